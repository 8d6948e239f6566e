-- uses: profiles_of_history
SELECT * EXCLUDE (period) FROM profiles_of_history
