-- uses: feature_rows
SELECT * EXCLUDE (is_pending) FROM feature_rows WHERE is_pending AND COLUMNS(*) IS NOT NULL
