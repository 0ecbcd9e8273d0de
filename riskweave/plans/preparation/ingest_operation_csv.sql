-- Load raw operation files into a typed table, setting bad lines aside.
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
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){20}') THEN 'bad_shape'
        WHEN TRY_CAST(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) IS NULL THEN 'bad_uid'
        WHEN NOT regexp_full_match(coalesce(f[3], ''), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'bad_time'
        WHEN f[2] IS NOT NULL AND TRY_CAST(regexp_extract(f[2], '^-?[0-9]+$') AS INT) IS NULL
          OR NOT regexp_full_match(f[5], '-?[0-9]+([.][0-9]+)?')
          OR f[6] IS NOT NULL AND TRY_CAST(regexp_extract(f[6], '^-?[0-9]+$') AS INT) IS NULL THEN 'bad_number'
        ELSE 'accepted' END AS status
    FROM fields WHERE starts_with(file_name, 'operation_')
)
SELECT line_id, f[1]::BIGINT AS uid, f[2]::INT AS day, f[3] AS time, f[4] AS mode, f[5]::DOUBLE AS success,
       f[6]::INT AS os, f[7] AS version, f[8] AS device1, f[9] AS device2, f[10] AS device_code1,
       f[11] AS device_code2, f[12] AS device_code3, f[13] AS ip1, f[14] AS ip2, f[15] AS ip1_sub,
       f[16] AS ip2_sub, f[17] AS mac1, f[18] AS mac2, f[19] AS wifi, f[20] AS geo_code
FROM judged WHERE status = 'accepted'
