-- Give each merchant and campaign the share of its labelled payments that are risky, with a 95% interval.
WITH events AS (
    SELECT DISTINCT * FROM transaction_train WHERE uid <> 17520
),
cells AS (
    FROM (SELECT uid, merchant, market_code FROM events)
    UNPIVOT (value FOR attribute IN (COLUMNS(* EXCLUDE (uid))))
),
rates AS (
    SELECT attribute, value, count(*) AS n_events, count(DISTINCT uid) AS n_users,
           count(DISTINCT uid) FILTER (tag = 1) AS n_positive_users, avg(tag) AS tag_rate
    FROM cells JOIN tag_train USING (uid) GROUP BY ALL
)
SELECT *,
       CASE WHEN tag_rate = 0 THEN 0 ELSE (tag_rate + 1.96 ^ 2 / (2 * n_events)
           - 1.96 * sqrt(tag_rate * (1 - tag_rate) / n_events + 1.96 ^ 2 / (4 * n_events ^ 2)))
           / (1 + 1.96 ^ 2 / n_events) END AS rate_low,
       CASE WHEN tag_rate = 1 THEN 1 ELSE (tag_rate + 1.96 ^ 2 / (2 * n_events)
           + 1.96 * sqrt(tag_rate * (1 - tag_rate) / n_events + 1.96 ^ 2 / (4 * n_events ^ 2)))
           / (1 + 1.96 ^ 2 / n_events) END AS rate_high
FROM rates
