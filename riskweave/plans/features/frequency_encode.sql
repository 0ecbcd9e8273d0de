-- Give each training payment the accounts and events that share its merchant, device and address.
WITH history AS (
    SELECT DISTINCT * FROM transaction_train WHERE uid <> 17520
)
SELECT e.*,
       CASE WHEN e.merchant IS NOT NULL THEN
           (SELECT count(DISTINCT uid) FROM history h WHERE h.merchant = e.merchant)
       END AS merchant_nunique_uid,
       CASE WHEN e.merchant IS NOT NULL THEN
           (SELECT count(*) FROM history h WHERE h.merchant = e.merchant)
       END AS merchant_count_uid,
       CASE WHEN e.device_code1 IS NOT NULL THEN
           (SELECT count(DISTINCT uid) FROM history h WHERE h.device_code1 = e.device_code1)
       END AS device_code1_nunique_uid,
       CASE WHEN e.device_code1 IS NOT NULL THEN
           (SELECT count(*) FROM history h WHERE h.device_code1 = e.device_code1)
       END AS device_code1_count_uid,
       CASE WHEN e.ip1 IS NOT NULL THEN
           (SELECT count(DISTINCT uid) FROM history h WHERE h.ip1 = e.ip1)
       END AS ip1_nunique_uid,
       CASE WHEN e.ip1 IS NOT NULL THEN
           (SELECT count(*) FROM history h WHERE h.ip1 = e.ip1)
       END AS ip1_count_uid
FROM history e
