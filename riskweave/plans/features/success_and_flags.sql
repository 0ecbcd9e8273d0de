-- Give each labelled account its success rate, and flags for telling systems and channels.
WITH operations AS (
    SELECT uid, avg(success) AS success_mean,
           max((os IS NOT DISTINCT FROM 105)::INT) AS os_has_105,
           max((os IS NOT DISTINCT FROM 107)::INT) AS os_has_107
    FROM (SELECT DISTINCT * FROM operation_train WHERE uid <> 17520) GROUP BY uid
),
transactions AS (
    SELECT uid,
           max((channel IS NOT DISTINCT FROM 118)::INT) AS channel_has_118,
           max((channel IS NOT DISTINCT FROM 119)::INT) AS channel_has_119
    FROM (SELECT DISTINCT * FROM transaction_train WHERE uid <> 17520) GROUP BY uid
)
SELECT uid,
       coalesce(success_mean, -1) AS success_mean,
       coalesce(os_has_105, -1) AS os_has_105,
       coalesce(os_has_107, -1) AS os_has_107,
       coalesce(channel_has_118, -1) AS channel_has_118,
       coalesce(channel_has_119, -1) AS channel_has_119
FROM tag_train LEFT JOIN operations USING (uid) LEFT JOIN transactions USING (uid)
