-- Summarise every pair of operation attributes per account, over its events that lack no attribute.
WITH events AS (
    SELECT DISTINCT *, CASE WHEN regexp_matches(time, '^[0-9]{2}') THEN time[1:2]::INT END AS hour
    FROM operation_train WHERE uid <> 17520
),
numbered AS (
    SELECT row_number() OVER () AS event, uid, [
        'day', 'time', 'mode', 'success', 'os', 'version', 'device1', 'device2', 'device_code1', 'device_code2',
        'device_code3', 'ip1', 'ip2', 'ip1_sub', 'ip2_sub', 'mac1', 'mac2', 'wifi', 'geo_code', 'hour'
    ] AS names, [
        day::VARCHAR, time, mode, success::VARCHAR, os::VARCHAR, version, device1, device2, device_code1,
        device_code2, device_code3, ip1, ip2, ip1_sub, ip2_sub, mac1, mac2, wifi, geo_code, hour::VARCHAR
    ] AS texts
    FROM events
),
cells AS MATERIALIZED (
    SELECT event, uid, list_count(texts) = len(texts) AS complete,
           generate_subscripts(names, 1) AS place, unnest(names) AS attribute, unnest(texts) AS value
    FROM numbered
),
pairs AS (
    SELECT a.uid, a.complete,
           a.attribute AS attribute_a, b.attribute AS attribute_b, a.value AS value_a, b.value AS value_b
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
WHERE complete
GROUP BY ALL
