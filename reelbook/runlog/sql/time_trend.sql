SELECT seq, row_count, execution_time,
       CASE WHEN min(row_count) OVER () < max(row_count) OVER ()
            THEN regr_slope(execution_time, row_count) OVER () END AS slope,
       avg(execution_time) OVER () - slope * avg(row_count) OVER () AS intercept,
       intercept + slope * row_count AS fitted_time
FROM query_runs
