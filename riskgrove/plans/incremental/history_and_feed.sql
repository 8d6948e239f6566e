-- uses: history, feed
FROM history UNION ALL BY NAME FROM feed
