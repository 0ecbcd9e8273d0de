-- Count the accounts and events of every value in the training operations.
WITH events AS (
    SELECT DISTINCT *, CASE WHEN regexp_matches(time, '^[0-9]{2}') THEN time[1:2]::INT END AS hour
    FROM operation_train WHERE uid <> 17520
)
SELECT attribute, value, count(DISTINCT uid) AS nunique_uid, count(*) AS count_uid
FROM (SELECT uid, COLUMNS(* EXCLUDE (uid))::VARCHAR FROM events)
UNPIVOT (value FOR attribute IN (COLUMNS(* EXCLUDE (uid))))
GROUP BY ALL
