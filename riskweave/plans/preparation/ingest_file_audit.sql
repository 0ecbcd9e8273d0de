-- Count each delivered file's lines by what happened to them.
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
operations AS (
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
),
transactions AS (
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
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'skipped') AS n_skipped,
       count(*) FILTER (status = 'bad_shape') AS n_bad_shape,
       count(*) FILTER (status = 'bad_uid') AS n_bad_uid,
       count(*) FILTER (status = 'bad_time') AS n_bad_time,
       count(*) FILTER (status = 'bad_number') AS n_bad_number,
       count(*) FILTER (status = 'accepted') AS n_accepted
FROM (FROM operations UNION ALL FROM transactions)
GROUP BY file_name
