SELECT target, samples, if(sizes > 1, intercept, NULL) AS base_ms,
    if(sizes > 1, slope, NULL) AS ms_per_byte,
    if(sizes > 1 AND times > 1, r * r, NULL) AS r_squared,
    if(ms_per_byte > 0, (3600000 - base_ms) / ms_per_byte, NULL) AS bytes_per_hour
FROM (
    SELECT target, count(*) AS samples, count(DISTINCT bytes_sent) AS sizes,
        count(DISTINCT duration_ms) AS times, regr_intercept(duration_ms, bytes_sent) AS intercept,
        regr_slope(duration_ms, bytes_sent) AS slope, corr(duration_ms, bytes_sent) AS r
    FROM tries WHERE succeeded AND bytes_sent IS NOT NULL AND duration_ms IS NOT NULL
    GROUP BY target
)
