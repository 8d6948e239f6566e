-- uses: profiles_of_feed
SELECT * EXCLUDE (period) FROM profiles_of_feed
