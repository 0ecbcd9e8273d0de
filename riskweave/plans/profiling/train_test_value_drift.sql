-- Measure per attribute how far the test logs have moved from the training logs.
WITH cells AS (
    -- The blank row keeps the columns of an empty log.
    SELECT 'operation' AS log_name, *
    FROM (SELECT split, uid, COLUMNS(* EXCLUDE (split, uid))::VARCHAR FROM (
        SELECT 'train' AS split, * FROM operation_train UNION ALL SELECT 'test', * FROM operation_test
        UNION ALL BY NAME SELECT NULL AS split))
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (split, uid))))
    UNION ALL
    SELECT 'transaction' AS log_name, *
    FROM (SELECT split, uid, COLUMNS(* EXCLUDE (split, uid))::VARCHAR FROM (
        SELECT 'train' AS split, * FROM transaction_train UNION ALL SELECT 'test', * FROM transaction_test
        UNION ALL BY NAME SELECT NULL AS split))
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (split, uid))))
),
counts AS (
    SELECT log_name, attribute, value,
           count(value) FILTER (split = 'train') AS train, count(value) FILTER (split = 'test') AS test
    FROM cells GROUP BY ALL
),
gaps AS (
    SELECT *, abs(train / nullif(sum(train) OVER own, 0) - test / nullif(sum(test) OVER own, 0)) AS gap
    FROM counts WINDOW own AS (PARTITION BY log_name, attribute)
)
SELECT log_name, attribute, count(*) FILTER (train > 0) AS train_values, count(*) FILTER (test > 0) AS test_values,
       count(value) FILTER (train = 0) AS unseen_values,
       coalesce(sum(test) FILTER (train = 0), 0)::BIGINT AS unseen_events, sum(gap) / 2 AS distance
FROM gaps GROUP BY ALL
