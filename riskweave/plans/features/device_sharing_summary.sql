-- Tell for each labelled account how many devices it used, and how many accounts share them.
WITH events AS (
    SELECT DISTINCT * FROM operation_train WHERE uid <> 17520
),
stats AS (
    SELECT device1, count(DISTINCT uid) AS users, count(*) AS n FROM events GROUP BY device1
),
accounts AS (
    SELECT uid, count(DISTINCT device1) AS devices, max(users) AS max_users, avg(users) AS mean_users,
           max(n) AS max_events
    FROM events LEFT JOIN stats USING (device1) GROUP BY uid
)
SELECT uid, coalesce(devices, -1) AS device1_nunique, coalesce(max_users, -1) AS device1_nunique_uid_max,
       coalesce(mean_users, -1) AS device1_nunique_uid_mean, coalesce(max_events, -1) AS device1_count_uid_max
FROM tag_train LEFT JOIN accounts USING (uid)
