-- Give each training payment the pair statistics of its own values.
WITH events AS (
    SELECT DISTINCT * FROM transaction_train WHERE uid <> 17520
),
by_merchant AS (
    SELECT merchant, count(DISTINCT device_code1) AS merchant_device_code1_nunique,
           count(device_code1) AS merchant_device_code1_count
    FROM events GROUP BY merchant
),
by_device_code1 AS (
    SELECT device_code1, count(DISTINCT ip1) AS device_code1_ip1_nunique,
           count(ip1) AS device_code1_ip1_count
    FROM events GROUP BY device_code1
),
by_ip1 AS (
    SELECT ip1, count(DISTINCT acc_id1) AS ip1_acc_id1_nunique,
           count(acc_id1) AS ip1_acc_id1_count
    FROM events GROUP BY ip1
)
SELECT * FROM events
JOIN by_merchant USING (merchant)
JOIN by_device_code1 USING (device_code1)
JOIN by_ip1 USING (ip1)
