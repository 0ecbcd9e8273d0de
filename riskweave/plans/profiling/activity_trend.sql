-- Fit events per account against account id in each log; large residuals point to outliers.
WITH activity AS (
    SELECT 'operation_train' AS table_name, uid, count(*) AS n_events FROM operation_train GROUP BY uid
    UNION ALL
    SELECT 'transaction_train' AS table_name, uid, count(*) AS n_events FROM transaction_train GROUP BY uid
    UNION ALL
    SELECT 'operation_test' AS table_name, uid, count(*) AS n_events FROM operation_test GROUP BY uid
    UNION ALL
    SELECT 'transaction_test' AS table_name, uid, count(*) AS n_events FROM transaction_test GROUP BY uid
),
shifted AS (
    SELECT *, min(uid) OVER (PARTITION BY table_name) AS origin, (uid::HUGEINT - origin)::DOUBLE AS x FROM activity
),
fits AS (
    SELECT table_name, covar_pop(n_events, x) / nullif(var_pop(x), 0) AS slope,
           avg(x) AS mean_x, avg(n_events) AS mean_y
    FROM shifted GROUP BY table_name
)
SELECT table_name, uid, n_events, slope, mean_y - slope * (mean_x + origin) AS intercept,
       mean_y + slope * (x - mean_x) AS fitted, n_events - fitted AS residual
FROM shifted JOIN fits USING (table_name)
