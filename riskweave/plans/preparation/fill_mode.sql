-- Fill every gap in the training operations with its column's most frequent value.
SELECT
    uid,
    coalesce(day,
        (SELECT day FROM operation_train GROUP BY 1 ORDER BY count(day) DESC, 1 LIMIT 1)
    ) AS day,
    time,
    coalesce(mode,
        (SELECT mode FROM operation_train GROUP BY 1 ORDER BY count(mode) DESC, 1 LIMIT 1)
    ) AS mode,
    coalesce(success,
        (SELECT success FROM operation_train GROUP BY 1 ORDER BY count(success) DESC, 1 LIMIT 1)
    ) AS success,
    coalesce(os,
        (SELECT os FROM operation_train GROUP BY 1 ORDER BY count(os) DESC, 1 LIMIT 1)
    ) AS os,
    coalesce(version,
        (SELECT version FROM operation_train GROUP BY 1 ORDER BY count(version) DESC, 1 LIMIT 1)
    ) AS version,
    coalesce(device1,
        (SELECT device1 FROM operation_train GROUP BY 1 ORDER BY count(device1) DESC, 1 LIMIT 1)
    ) AS device1,
    coalesce(device2,
        (SELECT device2 FROM operation_train GROUP BY 1 ORDER BY count(device2) DESC, 1 LIMIT 1)
    ) AS device2,
    coalesce(device_code1,
        (SELECT device_code1 FROM operation_train GROUP BY 1 ORDER BY count(device_code1) DESC, 1 LIMIT 1)
    ) AS device_code1,
    coalesce(device_code2,
        (SELECT device_code2 FROM operation_train GROUP BY 1 ORDER BY count(device_code2) DESC, 1 LIMIT 1)
    ) AS device_code2,
    coalesce(device_code3,
        (SELECT device_code3 FROM operation_train GROUP BY 1 ORDER BY count(device_code3) DESC, 1 LIMIT 1)
    ) AS device_code3,
    coalesce(ip1,
        (SELECT ip1 FROM operation_train GROUP BY 1 ORDER BY count(ip1) DESC, 1 LIMIT 1)
    ) AS ip1,
    coalesce(ip2,
        (SELECT ip2 FROM operation_train GROUP BY 1 ORDER BY count(ip2) DESC, 1 LIMIT 1)
    ) AS ip2,
    coalesce(ip1_sub,
        (SELECT ip1_sub FROM operation_train GROUP BY 1 ORDER BY count(ip1_sub) DESC, 1 LIMIT 1)
    ) AS ip1_sub,
    coalesce(ip2_sub,
        (SELECT ip2_sub FROM operation_train GROUP BY 1 ORDER BY count(ip2_sub) DESC, 1 LIMIT 1)
    ) AS ip2_sub,
    coalesce(mac1,
        (SELECT mac1 FROM operation_train GROUP BY 1 ORDER BY count(mac1) DESC, 1 LIMIT 1)
    ) AS mac1,
    coalesce(mac2,
        (SELECT mac2 FROM operation_train GROUP BY 1 ORDER BY count(mac2) DESC, 1 LIMIT 1)
    ) AS mac2,
    coalesce(wifi,
        (SELECT wifi FROM operation_train GROUP BY 1 ORDER BY count(wifi) DESC, 1 LIMIT 1)
    ) AS wifi,
    coalesce(geo_code,
        (SELECT geo_code FROM operation_train GROUP BY 1 ORDER BY count(geo_code) DESC, 1 LIMIT 1)
    ) AS geo_code
FROM operation_train
