-- Count the events of every labelled or active training account: labelled ones per log, and all together.
WITH x AS (
    SELECT uid, count(*) AS n FROM (SELECT DISTINCT * FROM operation_train) GROUP BY uid
),
y AS (
    SELECT uid, count(*) AS n FROM (SELECT DISTINCT * FROM transaction_train) GROUP BY uid
)
SELECT uid, tag, x.n * (tag IS NOT NULL)::INT AS uid_count_x, y.n * (tag IS NOT NULL)::INT AS uid_count_y,
       coalesce(x.n, 0) + coalesce(y.n, 0) AS n_events
FROM tag_train FULL JOIN x USING (uid) FULL JOIN y USING (uid)
