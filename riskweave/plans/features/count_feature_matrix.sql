-- Write the count matrices of both splits with features fitted on training, and return their filled cells.
WITH operations AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(time[1:2], '[0-9]{2}') THEN time[1:2]::INT END AS hour,
           CASE WHEN regexp_full_match(time[4:5], '[0-9]{2}') THEN time[4:5]::INT END AS minute,
           CASE WHEN regexp_full_match(time[7:8], '[0-9]{2}') THEN time[7:8]::INT END AS second
    FROM (SELECT 'train' AS split, * FROM operation_train UNION ALL SELECT 'test', * FROM operation_test)
),
transactions AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(time[1:2], '[0-9]{2}') THEN time[1:2]::INT END AS hour,
           CASE WHEN regexp_full_match(time[4:5], '[0-9]{2}') THEN time[4:5]::INT END AS minute,
           CASE WHEN regexp_full_match(time[7:8], '[0-9]{2}') THEN time[7:8]::INT END AS second
    FROM (SELECT 'train' AS split, * FROM transaction_train UNION ALL SELECT 'test', * FROM transaction_test)
),
cells AS (
    SELECT 'operation' AS log_name, *
    FROM (SELECT split, uid, COLUMNS(* EXCLUDE (split, uid))::VARCHAR FROM operations)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (split, uid))))
    UNION ALL
    SELECT 'transaction' AS log_name, *
    FROM (SELECT split, uid, COLUMNS(* EXCLUDE (split, uid))::VARCHAR FROM transactions)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (split, uid))))
),
spread AS (
    SELECT * FROM (SELECT DISTINCT log_name, attribute, value FROM cells WHERE split = 'train' AND value IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY log_name, attribute) < 50
)
SELECT split, log_name, uid, 'uid_count' AS feature,
       count(*) FILTER (split = 'test' OR uid IN (SELECT uid FROM tag_train)) AS value
FROM cells WHERE attribute = 'time' GROUP BY split, log_name, uid
UNION ALL
SELECT split, log_name, uid, attribute || '_nunique', count(DISTINCT value) FROM cells GROUP BY ALL
UNION ALL
SELECT split, log_name, uid, attribute || '_' || value || '_count', count(*)
FROM cells JOIN spread USING (log_name, attribute, value) GROUP BY ALL
