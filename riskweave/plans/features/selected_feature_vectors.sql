-- Build the scoring accounts' vectors for a saved feature list; a feature that the logs lack is -1.
WITH cells AS (
    SELECT '_x' AS suffix, *
    FROM (SELECT uid, COLUMNS(* EXCLUDE (uid))::VARCHAR
          FROM (SELECT DISTINCT * FROM operation_test WHERE uid <> 17520))
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (uid))))
    UNION ALL
    SELECT '_y' AS suffix, *
    FROM (SELECT uid, COLUMNS(* EXCLUDE (uid))::VARCHAR
          FROM (SELECT DISTINCT * FROM transaction_test WHERE uid <> 17520))
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (uid))))
),
stats AS (
    SELECT suffix, attribute, value, count(DISTINCT uid) AS nunique_uid, count(*) AS count_uid FROM cells GROUP BY ALL
),
summaries AS (
    SELECT suffix, attribute, uid, count(DISTINCT value) AS nunique,
           max(nunique_uid) AS nunique_uid_max, min(nunique_uid) AS nunique_uid_min,
           avg(nunique_uid) AS nunique_uid_mean,
           max(count_uid) AS count_uid_max, min(count_uid) AS count_uid_min, avg(count_uid) AS count_uid_mean,
           max((value IS NOT DISTINCT FROM '118')::INT) AS has_118
    FROM cells LEFT JOIN stats USING (suffix, attribute, value) GROUP BY ALL
),
named AS (
    SELECT uid, unnest([attribute || '_' || statistic, attribute || '_' || statistic || suffix]) AS feature, amount
    FROM summaries UNPIVOT (amount FOR statistic IN (COLUMNS(* EXCLUDE (suffix, attribute, uid))))
),
wanted AS (
    SELECT uid, [
        'device_code1_nunique_x', 'device1_nunique_uid_mean_x', 'device_code2_nunique_uid_mean_x',
        'ip1_nunique_uid_min_x', 'ip1_nunique_uid_mean_x', 'wifi_nunique_uid_mean', 'geo_code_count_uid_max_x',
        'trans_amt_nunique', 'merchant_nunique', 'trans_type2_nunique', 'channel_nunique_uid_max',
        'channel_nunique_uid_mean', 'day_nunique_uid_max_y', 'amt_src1_nunique_uid_min',
        'amt_src1_nunique_uid_mean', 'merchant_nunique_uid_max', 'merchant_nunique_uid_mean',
        'code1_nunique_uid_max', 'code1_nunique_uid_mean', 'device_code2_nunique_uid_max_y',
        'market_code_nunique_uid_mean', 'channel_count_uid_max', 'channel_count_uid_mean',
        'trans_amt_count_uid_min', 'amt_src1_count_uid_min', 'merchant_count_uid_max', 'merchant_count_uid_min',
        'merchant_count_uid_mean', 'trans_type1_count_uid_mean', 'geo_code_count_uid_max_y',
        'trans_type2_count_uid_mean', 'channel_has_118'
    ] AS names
    FROM scoring_users
)
SELECT uid, list(coalesce(amount, -1) ORDER BY place) AS features
FROM (SELECT uid, unnest(names) AS feature, generate_subscripts(names, 1) AS place FROM wanted)
LEFT JOIN named USING (uid, feature)
GROUP BY uid
