-- Count the different values of every operation attribute that each labelled account used.
WITH events AS (
    SELECT DISTINCT *, CASE WHEN regexp_matches(time, '^[0-9]{2}') THEN time[1:2]::INT END AS hour
    FROM operation_train WHERE uid <> 17520
),
counts AS (
    SELECT uid, count(DISTINCT COLUMNS(* EXCLUDE (uid))) AS '\0_nunique' FROM events GROUP BY uid
)
SELECT * FROM (SELECT uid FROM tag_train) LEFT JOIN counts USING (uid)
