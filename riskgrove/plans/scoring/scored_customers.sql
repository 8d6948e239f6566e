-- uses: customer_features, grades_of_forest_score
SELECT * FROM customer_features JOIN grades_of_forest_score USING (nameOrig)
