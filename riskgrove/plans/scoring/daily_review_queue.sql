-- uses: scores_of_paths_of_cells_of_profiles_of_history_to_date
SELECT *, row_number() OVER (PARTITION BY nameOrig ORDER BY day_no) - 1 AS times_queued_before
FROM (
    SELECT period AS day_no,
           (row_number() OVER (PARTITION BY period ORDER BY score DESC, nameOrig))::INTEGER AS queue_rank,
           nameOrig, score
    FROM scores_of_paths_of_cells_of_profiles_of_history_to_date
    QUALIFY queue_rank <= 50
)
