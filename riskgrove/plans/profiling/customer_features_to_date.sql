-- uses: profiles_of_history_to_date
SELECT * RENAME (period AS day_no) FROM profiles_of_history_to_date
