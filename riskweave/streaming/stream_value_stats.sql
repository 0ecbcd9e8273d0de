-- Keep the exact accounts and payments of each merchant, payee, device and address current.
WITH events AS (
    SELECT DISTINCT * FROM transaction_test WHERE uid <> 17520
)
SELECT attribute, value, count(DISTINCT uid) AS nunique_uid, count(*) AS count_uid
FROM (SELECT uid, merchant, acc_id3, device_code1, device_code2, device_code3, ip1, mac1 FROM events)
UNPIVOT (value FOR attribute IN (COLUMNS(* EXCLUDE (uid))))
GROUP BY ALL
