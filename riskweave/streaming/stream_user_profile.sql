-- Keep one profile per account current from both logs: events, addresses, success rate and flags.
WITH operations AS (
    SELECT uid, count(*) AS n_operations, avg(success) AS success_mean,
           max((os IS NOT DISTINCT FROM 105)::INT) AS os_has_105,
           max((os IS NOT DISTINCT FROM 107)::INT) AS os_has_107
    FROM (SELECT DISTINCT * FROM operation_test WHERE uid <> 17520) GROUP BY uid
),
transactions AS (
    SELECT uid, count(*) AS n_transactions,
           max((channel IS NOT DISTINCT FROM 118)::INT) AS channel_has_118,
           max((channel IS NOT DISTINCT FROM 119)::INT) AS channel_has_119
    FROM (SELECT DISTINCT * FROM transaction_test WHERE uid <> 17520) GROUP BY uid
),
addresses AS (
    SELECT uid, count(DISTINCT ip1) AS ip1_nunique
    FROM (SELECT uid, ip1 FROM operation_test UNION SELECT uid, ip1 FROM transaction_test)
    WHERE uid <> 17520 GROUP BY uid
)
SELECT uid, coalesce(n_operations, 0) AS n_operations, coalesce(n_transactions, 0) AS n_transactions, ip1_nunique,
       coalesce(success_mean, -1) AS success_mean,
       coalesce(os_has_105, -1) AS os_has_105,
       coalesce(os_has_107, -1) AS os_has_107,
       coalesce(channel_has_118, -1) AS channel_has_118,
       coalesce(channel_has_119, -1) AS channel_has_119
FROM addresses LEFT JOIN operations USING (uid) LEFT JOIN transactions USING (uid)
