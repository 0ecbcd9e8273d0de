-- List each log's busiest accounts, as candidates for exclusion.
WITH activity AS (
    SELECT 'operation_train' AS table_name, uid, count(*) AS n_events FROM operation_train GROUP BY uid
    UNION ALL
    SELECT 'transaction_train' AS table_name, uid, count(*) AS n_events FROM transaction_train GROUP BY uid
    UNION ALL
    SELECT 'operation_test' AS table_name, uid, count(*) AS n_events FROM operation_test GROUP BY uid
    UNION ALL
    SELECT 'transaction_test' AS table_name, uid, count(*) AS n_events FROM transaction_test GROUP BY uid
)
SELECT table_name, (row_number() OVER (PARTITION BY table_name ORDER BY n_events DESC, uid))::INT AS place,
       uid, n_events, n_events / sum(n_events) OVER (PARTITION BY table_name) AS event_share,
       n_events / median(n_events) OVER (PARTITION BY table_name) AS times_median
FROM activity QUALIFY place <= 20
