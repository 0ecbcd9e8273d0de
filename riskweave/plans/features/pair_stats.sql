-- Count, for each identifier value in the operations, the values of every other identifier seen with it.
WITH events AS (
    SELECT DISTINCT * FROM operation_train WHERE uid <> 17520
),
numbered AS (
    SELECT row_number() OVER () AS event, uid, [
        'device_code1', 'device_code2', 'device_code3', 'ip1', 'mac1', 'wifi', 'geo_code'
    ] AS names, [
        device_code1, device_code2, device_code3, ip1, mac1, wifi, geo_code
    ] AS texts
    FROM events
),
cells AS MATERIALIZED (
    SELECT event, uid, generate_subscripts(names, 1) AS place, unnest(names) AS attribute, unnest(texts) AS value
    FROM numbered
),
pairs AS (
    SELECT a.uid, a.attribute AS attribute_a, b.attribute AS attribute_b, a.value AS value_a, b.value AS value_b
    FROM cells a JOIN cells b ON a.event = b.event AND a.place <> b.place
    WHERE a.value IS NOT NULL
)
SELECT attribute_a, attribute_b, value_a, count(DISTINCT value_b) AS nunique_b, count(value_b) AS count_b
FROM pairs GROUP BY ALL
