-- List the devices and addresses with the most accounts in both training logs, and how many are risky.
WITH events AS (
    SELECT uid, device_code1, device_code2, device_code3, ip1, ip1_sub, mac1 FROM operation_train
    UNION
    SELECT uid, device_code1, device_code2, device_code3, ip1, ip1_sub, mac1 FROM transaction_train
),
uses AS (
    SELECT DISTINCT * FROM events UNPIVOT (value FOR attribute IN (COLUMNS(* EXCLUDE (uid)))) WHERE uid <> 17520
),
counts AS (
    SELECT attribute, value, count(*) AS n_users, count(tag) AS n_labelled, count(*) FILTER (tag = 1) AS n_positive
    FROM uses LEFT JOIN tag_train USING (uid) GROUP BY ALL
)
SELECT attribute, (row_number() OVER (PARTITION BY attribute ORDER BY n_users DESC, value))::INT AS place,
       value, n_users, n_labelled, n_positive
FROM counts QUALIFY place <= 100
