SELECT line, model_id, created_ts, library_version, features, coefficients, intercept,
       first_value(CASE WHEN library_version = '1.4' THEN model_id END IGNORE NULLS) OVER newest_first
           AS same_version_model_id
FROM predictors
WHERE line IN ('C', 'D', 'E', 'H', 'J', 'K', 'L', 'N', 'P', 'R', 'U')
WINDOW newest_first AS (PARTITION BY line ORDER BY created_ts DESC NULLS LAST, model_id DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER newest_first = 1
