-- uses: cuts_of_forest_score
SELECT * FROM cuts_of_forest_score
