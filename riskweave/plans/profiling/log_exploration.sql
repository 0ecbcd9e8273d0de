-- Write how common and how risky each value of every small attribute is, and each account's events.
WITH cells AS (
    SELECT 'operation_train' AS table_name, *
    FROM (SELECT uid, COLUMNS(* EXCLUDE (uid))::VARCHAR FROM operation_train)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (uid))))
    UNION ALL
    SELECT 'transaction_train' AS table_name, *
    FROM (SELECT uid, COLUMNS(* EXCLUDE (uid))::VARCHAR FROM transaction_train)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (uid))))
    UNION ALL
    SELECT 'operation_test' AS table_name, *
    FROM (SELECT uid, COLUMNS(* EXCLUDE (uid))::VARCHAR FROM operation_test)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (uid))))
    UNION ALL
    SELECT 'transaction_test' AS table_name, *
    FROM (SELECT uid, COLUMNS(* EXCLUDE (uid))::VARCHAR FROM transaction_test)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (uid))))
),
rates AS (
    SELECT table_name, attribute, value, count(*) AS n_events, count(tag) AS n_labelled, avg(tag) AS tag_rate
    FROM cells LEFT JOIN tag_train ON tag_train.uid = CASE WHEN table_name LIKE '%train' THEN cells.uid END
    GROUP BY table_name, attribute, value
    QUALIFY count(*) OVER (PARTITION BY table_name, attribute) < 50
)
SELECT *,
       CASE WHEN tag_rate = 0 THEN 0 ELSE (tag_rate + 1.96 ^ 2 / (2 * n_labelled)
           - 1.96 * sqrt(tag_rate * (1 - tag_rate) / n_labelled + 1.96 ^ 2 / (4 * n_labelled ^ 2)))
           / (1 + 1.96 ^ 2 / n_labelled) END AS rate_low,
       CASE WHEN tag_rate = 1 THEN 1 ELSE (tag_rate + 1.96 ^ 2 / (2 * n_labelled)
           + 1.96 * sqrt(tag_rate * (1 - tag_rate) / n_labelled + 1.96 ^ 2 / (4 * n_labelled ^ 2)))
           / (1 + 1.96 ^ 2 / n_labelled) END AS rate_high
FROM rates WHERE value IS NOT NULL
