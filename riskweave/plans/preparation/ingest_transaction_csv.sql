-- Load raw payment files into a typed table, setting bad lines aside.
WITH fields AS (
    SELECT *, [
        CASE WHEN t NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN t END
        FOR t IN [
            CASE WHEN starts_with(r, '"') THEN replace(r[2:-2], '""', '"') ELSE r END
            FOR r IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ]
    ] AS f
    FROM export_lines
),
judged AS (
    SELECT line_id, file_name, f, CASE
        WHEN line_no = 1 OR line_text = '' THEN 'skipped'
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){27}') THEN 'bad_shape'
        WHEN TRY_CAST(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) IS NULL THEN 'bad_uid'
        WHEN NOT regexp_full_match(coalesce(f[3], ''), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'bad_time'
        WHEN f[2] IS NOT NULL AND TRY_CAST(regexp_extract(f[2], '^-?[0-9]+$') AS INT) IS NULL
          OR f[4] IS NOT NULL AND TRY_CAST(regexp_extract(f[4], '^-?[0-9]+$') AS INT) IS NULL
          OR f[5] IS NOT NULL AND TRY_CAST(regexp_extract(f[5], '^-?[0-9]+$') AS BIGINT) IS NULL
          OR f[6] IS NOT NULL AND TRY_CAST(regexp_extract(f[6], '^-?[0-9]+$') AS BIGINT) IS NULL THEN 'bad_number'
        ELSE 'accepted' END AS status
    FROM fields WHERE starts_with(file_name, 'transaction_')
)
SELECT line_id, f[1]::BIGINT AS uid, f[2]::INT AS day, f[3] AS time, f[4]::INT AS channel,
       f[5]::BIGINT AS trans_amt, f[6]::BIGINT AS bal, f[7] AS amt_src1, f[8] AS amt_src2, f[9] AS merchant,
       f[10] AS code1, f[11] AS code2, f[12] AS trans_type1, f[13] AS trans_type2, f[14] AS acc_id1,
       f[15] AS acc_id2, f[16] AS acc_id3, f[17] AS device1, f[18] AS device2, f[19] AS device_code1,
       f[20] AS device_code2, f[21] AS device_code3, f[22] AS ip1, f[23] AS ip1_sub, f[24] AS mac1,
       f[25] AS geo_code, f[26] AS market_code, f[27] AS market_type
FROM judged WHERE status = 'accepted'
