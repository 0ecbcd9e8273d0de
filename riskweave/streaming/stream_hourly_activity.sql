-- Keep each account's operations and failures per hour current.
WITH events AS (
    SELECT DISTINCT *, CASE WHEN regexp_matches(time, '^[0-9]{2}') THEN time[1:2]::INT END AS hour
    FROM operation_test WHERE uid <> 17520
)
SELECT uid, day, hour, count(*) AS n_events, count(*) FILTER (success = 0) AS n_failed
FROM events WHERE day IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
