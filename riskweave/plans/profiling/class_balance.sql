-- Count the risky and the normal among the training accounts and among each log's events.
WITH samples AS (
    SELECT 'user' AS unit, uid FROM tag_train
    UNION ALL
    SELECT 'operation', uid FROM (SELECT DISTINCT * FROM operation_train)
    UNION ALL
    SELECT 'transaction', uid FROM (SELECT DISTINCT * FROM transaction_train)
)
SELECT unit, count(*) FILTER (tag = 1) AS n_positive, count(*) FILTER (tag = 0) AS n_negative,
       count(uid) - count(tag) AS n_unlabelled, n_positive / nullif(n_negative, 0) AS ratio
FROM (VALUES ('user'), ('operation'), ('transaction')) units (unit)
LEFT JOIN samples USING (unit) LEFT JOIN tag_train USING (uid)
GROUP BY unit
