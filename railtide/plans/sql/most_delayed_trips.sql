-- uses: long_runs
SELECT *, mean_delay > quantile_cont(mean_delay, 0.9) OVER () + 1e-9 AS high_mean,
       max_delay > quantile_cont(max_delay::DOUBLE, 0.9) OVER () + 1e-9 AS high_max
FROM long_runs
QUALIFY high_mean OR high_max
