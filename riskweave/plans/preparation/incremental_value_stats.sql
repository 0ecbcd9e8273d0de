-- Merge the training payments week by week into stored counts of accounts and events per value.
WITH events AS (
    SELECT DISTINCT *, CASE WHEN regexp_matches(time, '^[0-9]{2}') THEN time[1:2]::INT END AS hour
    FROM transaction_train WHERE uid <> 17520
),
batched AS (
    SELECT *, CASE WHEN day <= 7 THEN 1 WHEN day <= 14 THEN 2 WHEN day <= 21 THEN 3 ELSE 4 END AS batch FROM events
)
SELECT attribute, value, count(DISTINCT uid) AS nunique_uid, count(*) AS count_uid,
       min(batch) AS first_batch, max(batch) AS last_batch
FROM (SELECT uid, batch, COLUMNS(* EXCLUDE (uid, batch))::VARCHAR FROM batched)
UNPIVOT (value FOR attribute IN (COLUMNS(* EXCLUDE (uid, batch))))
GROUP BY ALL
