-- uses: scores_of_paths_of_cells_of_profiles_of_history
SELECT nameOrig, mean_path_length, score FROM scores_of_paths_of_cells_of_profiles_of_history
