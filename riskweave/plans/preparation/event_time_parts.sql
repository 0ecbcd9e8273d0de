-- Read the hour, minute, second and second of the day from the time of every training event.
WITH events AS (
    SELECT 'operation' AS log_name, uid, day, time FROM operation_train
    UNION ALL
    SELECT 'transaction' AS log_name, uid, day, time FROM transaction_train
)
SELECT *,
       CASE WHEN regexp_full_match(time[1:2], '[0-9]{2}') THEN time[1:2]::INT END AS hour,
       CASE WHEN regexp_full_match(time[4:5], '[0-9]{2}') THEN time[4:5]::INT END AS minute,
       CASE WHEN regexp_full_match(time[7:8], '[0-9]{2}') THEN time[7:8]::INT END AS second,
       CASE WHEN regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN time[1:2]::INT * 3600 + time[4:5]::INT * 60 + time[7:8]::INT END AS second_of_day
FROM events
