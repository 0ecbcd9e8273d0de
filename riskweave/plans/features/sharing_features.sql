-- Summarise, per account and payment attribute, how widely the account's values are shared.
WITH events AS (
    SELECT DISTINCT *, CASE WHEN regexp_matches(time, '^[0-9]{2}') THEN time[1:2]::INT END AS hour
    FROM transaction_train WHERE uid <> 17520
),
cells AS (
    FROM (SELECT uid, COLUMNS(* EXCLUDE (uid))::VARCHAR FROM events)
    UNPIVOT (value FOR attribute IN (COLUMNS(* EXCLUDE (uid))))
),
stats AS (
    SELECT attribute, value, count(DISTINCT uid) AS nunique_uid, count(*) AS count_uid
    FROM cells GROUP BY ALL
)
SELECT uid, attribute, count(*) AS n_events,
       max(nunique_uid) AS nunique_uid_max, min(nunique_uid) AS nunique_uid_min, avg(nunique_uid) AS nunique_uid_mean,
       max(count_uid) AS count_uid_max, min(count_uid) AS count_uid_min, avg(count_uid) AS count_uid_mean
FROM cells JOIN stats USING (attribute, value)
GROUP BY ALL
