-- Take the earliest training operations, as a repeatable trial input.
SELECT (row_number() OVER (ORDER BY
    day, time, uid, mode, success, os, version, device1, device2, device_code1, device_code2, device_code3, ip1,
    ip2, ip1_sub, ip2_sub, mac1, mac2, wifi, geo_code
))::INT AS place, *
FROM operation_train
QUALIFY place <= 10000
