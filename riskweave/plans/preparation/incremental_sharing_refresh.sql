-- Apply the newest day of operations to stored sharing features, and return the rows that it changed.
WITH cells AS (
    FROM (SELECT uid, day, device_code1, device_code2, device_code3, ip1, mac1, wifi
          FROM operation_train WHERE uid <> 17520)
    UNPIVOT (value FOR attribute IN (COLUMNS(* EXCLUDE (uid, day))))
),
earlier AS (
    SELECT uid, attribute, count(DISTINCT value) AS nunique, max(users) AS widest
    FROM (SELECT *, count(DISTINCT uid) OVER (PARTITION BY attribute, value) AS users FROM cells
          WHERE day IS NULL OR day < (SELECT max(day) FROM operation_train WHERE uid <> 17520))
    GROUP BY ALL
),
later AS (
    SELECT uid, attribute, count(DISTINCT value) AS nunique, max(users) AS widest
    FROM (SELECT *, count(DISTINCT uid) OVER (PARTITION BY attribute, value) AS users FROM cells)
    GROUP BY ALL
)
SELECT uid, attribute, CASE WHEN earlier.nunique IS NULL THEN 'insert' ELSE 'update' END AS action,
       earlier.nunique AS old_nunique, later.nunique AS new_nunique,
       earlier.widest AS old_nunique_uid_max, later.widest AS new_nunique_uid_max
FROM later LEFT JOIN earlier USING (uid, attribute)
WHERE earlier.nunique IS DISTINCT FROM later.nunique OR earlier.widest IS DISTINCT FROM later.widest
