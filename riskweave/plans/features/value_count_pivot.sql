-- Spread each account's training operations over one column per listed value.
WITH events AS (
    SELECT DISTINCT *, CASE WHEN regexp_matches(time, '^[0-9]{2}') THEN time[1:2]::INT END AS hour FROM operation_train
)
SELECT uid,
       nullif(count(*) FILTER (os = 101), 0) AS os_101_count,
       nullif(count(*) FILTER (os = 102), 0) AS os_102_count,
       nullif(count(*) FILTER (os = 103), 0) AS os_103_count,
       nullif(count(*) FILTER (os = 104), 0) AS os_104_count,
       nullif(count(*) FILTER (os = 105), 0) AS os_105_count,
       nullif(count(*) FILTER (os = 106), 0) AS os_106_count,
       nullif(count(*) FILTER (os = 107), 0) AS os_107_count,
       nullif(count(*) FILTER (hour = 0), 0) AS hour_0_count,
       nullif(count(*) FILTER (hour = 1), 0) AS hour_1_count,
       nullif(count(*) FILTER (hour = 2), 0) AS hour_2_count,
       nullif(count(*) FILTER (hour = 3), 0) AS hour_3_count,
       nullif(count(*) FILTER (hour = 4), 0) AS hour_4_count,
       nullif(count(*) FILTER (hour = 5), 0) AS hour_5_count,
       nullif(count(*) FILTER (hour = 6), 0) AS hour_6_count,
       nullif(count(*) FILTER (hour = 7), 0) AS hour_7_count,
       nullif(count(*) FILTER (hour = 8), 0) AS hour_8_count,
       nullif(count(*) FILTER (hour = 9), 0) AS hour_9_count,
       nullif(count(*) FILTER (hour = 10), 0) AS hour_10_count,
       nullif(count(*) FILTER (hour = 11), 0) AS hour_11_count,
       nullif(count(*) FILTER (hour = 12), 0) AS hour_12_count,
       nullif(count(*) FILTER (hour = 13), 0) AS hour_13_count,
       nullif(count(*) FILTER (hour = 14), 0) AS hour_14_count,
       nullif(count(*) FILTER (hour = 15), 0) AS hour_15_count,
       nullif(count(*) FILTER (hour = 16), 0) AS hour_16_count,
       nullif(count(*) FILTER (hour = 17), 0) AS hour_17_count,
       nullif(count(*) FILTER (hour = 18), 0) AS hour_18_count,
       nullif(count(*) FILTER (hour = 19), 0) AS hour_19_count,
       nullif(count(*) FILTER (hour = 20), 0) AS hour_20_count,
       nullif(count(*) FILTER (hour = 21), 0) AS hour_21_count,
       nullif(count(*) FILTER (hour = 22), 0) AS hour_22_count,
       nullif(count(*) FILTER (hour = 23), 0) AS hour_23_count
FROM events GROUP BY uid
