-- Count the nulls and distinct values of every log column, and mark those with few values.
WITH cells AS (
    -- The blank row keeps the columns of an empty table.
    SELECT 'operation_train' AS table_name, *
    FROM (SELECT true AS present, COLUMNS(*)::VARCHAR FROM operation_train UNION ALL BY NAME SELECT NULL AS present)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (present))))
    UNION ALL
    SELECT 'transaction_train' AS table_name, *
    FROM (SELECT true AS present, COLUMNS(*)::VARCHAR FROM transaction_train UNION ALL BY NAME SELECT NULL AS present)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (present))))
    UNION ALL
    SELECT 'operation_test' AS table_name, *
    FROM (SELECT true AS present, COLUMNS(*)::VARCHAR FROM operation_test UNION ALL BY NAME SELECT NULL AS present)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (present))))
    UNION ALL
    SELECT 'transaction_test' AS table_name, *
    FROM (SELECT true AS present, COLUMNS(*)::VARCHAR FROM transaction_test UNION ALL BY NAME SELECT NULL AS present)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (present))))
)
SELECT table_name, attribute AS column_name, count(present) AS n_rows, count(present) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct,
       n_distinct < 50 AS is_low, n_distinct + (n_null > 0)::INT < 50 AS is_low_with_null
FROM cells GROUP BY table_name, attribute
