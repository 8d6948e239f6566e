-- The isolation score that the paths in $input give each profile.
SELECT nameOrig, period, avg(path_length)::DOUBLE AS mean_path_length,
       pow(2, -mean_path_length / (2 * (ln(255) + 0.5772156649) - 2 * 255 / 256)) AS score
FROM $input GROUP BY nameOrig, period
