-- Summarise chosen pairs of payment attributes per account over all its events, which suits sparse logs.
WITH events AS (
    SELECT DISTINCT * FROM transaction_train WHERE uid <> 17520
),
numbered AS (
    SELECT row_number() OVER () AS event, uid, [
        'channel', 'trans_amt', 'merchant', 'acc_id1', 'acc_id3', 'device_code1', 'ip1', 'geo_code', 'market_code'
    ] AS names, [
        channel::VARCHAR, trans_amt::VARCHAR, merchant, acc_id1, acc_id3, device_code1, ip1, geo_code, market_code
    ] AS texts
    FROM events
),
cells AS MATERIALIZED (
    SELECT event, uid, generate_subscripts(names, 1) AS place, unnest(names) AS attribute, unnest(texts) AS value
    FROM numbered
),
pairs AS (
    SELECT a.uid, a.attribute AS attribute_a, b.attribute AS attribute_b, a.value AS value_a, b.value AS value_b
    FROM cells a JOIN cells b ON a.event = b.event AND a.place < b.place
    WHERE a.value IS NOT NULL
),
stats AS (
    SELECT attribute_a, attribute_b, value_a, count(DISTINCT value_b) AS nunique, count(value_b) AS count
    FROM pairs GROUP BY ALL
)
SELECT uid, attribute_a, attribute_b,
       max(nunique) AS nunique_max, min(nunique) AS nunique_min, avg(nunique) AS nunique_mean,
       max(count) AS count_max, min(count) AS count_min, avg(count) AS count_mean
FROM pairs JOIN stats USING (attribute_a, attribute_b, value_a)
GROUP BY ALL
