-- uses: standard_scores_of_cells_of_profiles_of_feed
SELECT * FROM standard_scores_of_cells_of_profiles_of_feed
