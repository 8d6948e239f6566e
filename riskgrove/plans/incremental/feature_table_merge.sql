-- uses: profiles_of_history_and_feed
SELECT nameOrig,
       CASE WHEN NOT EXISTS (FROM feed WHERE feed.nameOrig = p.nameOrig) THEN 'UNCHANGED'
            WHEN EXISTS (FROM history WHERE history.nameOrig = p.nameOrig) THEN 'UPDATED'
            ELSE 'INSERTED' END AS merge_action,
       * EXCLUDE (nameOrig, period)
FROM profiles_of_history_and_feed p
