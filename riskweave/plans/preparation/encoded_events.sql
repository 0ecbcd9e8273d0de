-- Encode the test payments with fill values and codes fitted on the training payments, and save those.
WITH counts AS (
    SELECT attribute, value, count(*) AS n,
           CASE WHEN attribute IN ('day', 'channel', 'trans_amt', 'bal') THEN value::BIGINT END AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_train)
    UNPIVOT (value FOR attribute IN (COLUMNS(*)))
    GROUP BY attribute, value
),
ranked AS (
    SELECT attribute, value,
           row_number() OVER (PARTITION BY attribute ORDER BY number, value) - 1 AS code,
           row_number() OVER (PARTITION BY attribute ORDER BY n DESC, number, value) = 1 AS is_fill
    FROM counts
),
codes AS (
    SELECT attribute, value AS seen, value, code FROM ranked
    UNION ALL
    SELECT attribute, NULL AS seen, value, code FROM ranked WHERE is_fill
)
SELECT uid,
       coalesce(day, (SELECT value::INT FROM codes WHERE attribute = 'day'
                 AND seen IS NULL)) AS day,
       CASE WHEN regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN time[1:2]::INT * 3600 + time[4:5]::INT * 60 + time[7:8]::INT END AS time,
       coalesce((SELECT code FROM codes WHERE attribute = 'channel'
                 AND seen IS NOT DISTINCT FROM channel::VARCHAR), -1) AS channel,
       coalesce(trans_amt, (SELECT value::BIGINT FROM codes WHERE attribute = 'trans_amt'
                 AND seen IS NULL)) AS trans_amt,
       coalesce(bal, (SELECT value::BIGINT FROM codes WHERE attribute = 'bal'
                 AND seen IS NULL)) AS bal,
       coalesce((SELECT code FROM codes WHERE attribute = 'amt_src1'
                 AND seen IS NOT DISTINCT FROM amt_src1), -1) AS amt_src1,
       coalesce((SELECT code FROM codes WHERE attribute = 'amt_src2'
                 AND seen IS NOT DISTINCT FROM amt_src2), -1) AS amt_src2,
       coalesce((SELECT code FROM codes WHERE attribute = 'merchant'
                 AND seen IS NOT DISTINCT FROM merchant), -1) AS merchant,
       coalesce((SELECT code FROM codes WHERE attribute = 'code1'
                 AND seen IS NOT DISTINCT FROM code1), -1) AS code1,
       coalesce((SELECT code FROM codes WHERE attribute = 'code2'
                 AND seen IS NOT DISTINCT FROM code2), -1) AS code2,
       coalesce((SELECT code FROM codes WHERE attribute = 'trans_type1'
                 AND seen IS NOT DISTINCT FROM trans_type1), -1) AS trans_type1,
       coalesce((SELECT code FROM codes WHERE attribute = 'trans_type2'
                 AND seen IS NOT DISTINCT FROM trans_type2), -1) AS trans_type2,
       coalesce((SELECT code FROM codes WHERE attribute = 'acc_id1'
                 AND seen IS NOT DISTINCT FROM acc_id1), -1) AS acc_id1,
       coalesce((SELECT code FROM codes WHERE attribute = 'acc_id2'
                 AND seen IS NOT DISTINCT FROM acc_id2), -1) AS acc_id2,
       coalesce((SELECT code FROM codes WHERE attribute = 'acc_id3'
                 AND seen IS NOT DISTINCT FROM acc_id3), -1) AS acc_id3,
       coalesce((SELECT code FROM codes WHERE attribute = 'device1'
                 AND seen IS NOT DISTINCT FROM device1), -1) AS device1,
       coalesce((SELECT code FROM codes WHERE attribute = 'device2'
                 AND seen IS NOT DISTINCT FROM device2), -1) AS device2,
       coalesce((SELECT code FROM codes WHERE attribute = 'device_code1'
                 AND seen IS NOT DISTINCT FROM device_code1), -1) AS device_code1,
       coalesce((SELECT code FROM codes WHERE attribute = 'device_code2'
                 AND seen IS NOT DISTINCT FROM device_code2), -1) AS device_code2,
       coalesce((SELECT code FROM codes WHERE attribute = 'device_code3'
                 AND seen IS NOT DISTINCT FROM device_code3), -1) AS device_code3,
       coalesce((SELECT code FROM codes WHERE attribute = 'ip1'
                 AND seen IS NOT DISTINCT FROM ip1), -1) AS ip1,
       coalesce((SELECT code FROM codes WHERE attribute = 'ip1_sub'
                 AND seen IS NOT DISTINCT FROM ip1_sub), -1) AS ip1_sub,
       coalesce((SELECT code FROM codes WHERE attribute = 'mac1'
                 AND seen IS NOT DISTINCT FROM mac1), -1) AS mac1,
       coalesce((SELECT code FROM codes WHERE attribute = 'geo_code'
                 AND seen IS NOT DISTINCT FROM geo_code), -1) AS geo_code,
       coalesce((SELECT code FROM codes WHERE attribute = 'market_code'
                 AND seen IS NOT DISTINCT FROM market_code), -1) AS market_code,
       coalesce((SELECT code FROM codes WHERE attribute = 'market_type'
                 AND seen IS NOT DISTINCT FROM market_type), -1) AS market_type
FROM transaction_test
