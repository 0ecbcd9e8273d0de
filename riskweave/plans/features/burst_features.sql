-- Measure each account's events per active day and per active hour, in both training logs.
WITH events AS (
    SELECT 'operation' AS log_name, uid, day,
           CASE WHEN regexp_matches(time, '^[0-9]{2}') THEN time[1:2]::INT END AS hour
    FROM (SELECT DISTINCT * FROM operation_train WHERE uid <> 17520)
    UNION ALL
    SELECT 'transaction' AS log_name, uid, day,
           CASE WHEN regexp_matches(time, '^[0-9]{2}') THEN time[1:2]::INT END AS hour
    FROM (SELECT DISTINCT * FROM transaction_train WHERE uid <> 17520)
),
daily AS (
    SELECT log_name, uid, max(n) AS day_frequency_max, min(n) AS day_frequency_min, avg(n) AS day_frequency_mean
    FROM (SELECT log_name, uid, day, count(*) AS n FROM events
          WHERE day IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
),
hourly AS (
    SELECT log_name, uid, max(n) AS hour_frequency_max, min(n) AS hour_frequency_min, avg(n) AS hour_frequency_mean
    FROM (SELECT log_name, uid, day, hour, count(*) AS n FROM events
          WHERE day IS NOT NULL AND hour IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT *
FROM (SELECT DISTINCT log_name, uid FROM events)
LEFT JOIN daily USING (log_name, uid)
LEFT JOIN hourly USING (log_name, uid)
