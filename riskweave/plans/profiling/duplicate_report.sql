-- Count the exact repeats in each log.
WITH sizes AS (
    SELECT 'operation_train' AS table_name,
           (SELECT count(*) FROM operation_train) AS rows_before, count(*) AS rows_after
    FROM (SELECT DISTINCT * FROM operation_train)
    UNION ALL
    SELECT 'transaction_train' AS table_name,
           (SELECT count(*) FROM transaction_train) AS rows_before, count(*) AS rows_after
    FROM (SELECT DISTINCT * FROM transaction_train)
    UNION ALL
    SELECT 'operation_test' AS table_name,
           (SELECT count(*) FROM operation_test) AS rows_before, count(*) AS rows_after
    FROM (SELECT DISTINCT * FROM operation_test)
    UNION ALL
    SELECT 'transaction_test' AS table_name,
           (SELECT count(*) FROM transaction_test) AS rows_before, count(*) AS rows_after
    FROM (SELECT DISTINCT * FROM transaction_test)
)
SELECT *, rows_before - rows_after AS rows_removed FROM sizes
