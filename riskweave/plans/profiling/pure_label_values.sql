-- Find the values that only risky or only normal accounts use; they are candidates for flags.
WITH cells AS (
    SELECT 'operation' AS log_name, *
    FROM (SELECT uid, COLUMNS(* EXCLUDE (uid))::VARCHAR FROM operation_train)
    UNPIVOT (value FOR attribute IN (COLUMNS(* EXCLUDE (uid))))
    UNION ALL
    SELECT 'transaction' AS log_name, *
    FROM (SELECT uid, COLUMNS(* EXCLUDE (uid))::VARCHAR FROM transaction_train)
    UNPIVOT (value FOR attribute IN (COLUMNS(* EXCLUDE (uid))))
)
SELECT log_name, attribute, value, min(labels.tag) AS tag, count(DISTINCT uid) AS n_users, count(*) AS n_events
FROM cells JOIN tag_train AS labels USING (uid)
WHERE attribute NOT IN ('day', 'time')
GROUP BY log_name, attribute, value
HAVING n_users >= 5 AND min(labels.tag) = max(labels.tag)
