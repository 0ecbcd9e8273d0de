-- Stop on a broken input, then report how well each log and its account list cover each other.
SELECT 'operation_train' AS table_name, count(*) AS n_events, count(DISTINCT uid) AS n_users,
       (SELECT count(*) FROM tag_train ANTI JOIN operation_train USING (uid)) AS listed_without_events,
       count(DISTINCT uid) FILTER (listed.uid IS NULL) AS unlisted_users,
       count(*) FILTER (listed.uid IS NULL) AS unlisted_events,
       count(*) FILTER (day IS NULL) AS null_day_events,
       count(*) FILTER (NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')) AS bad_time_events
FROM operation_train LEFT JOIN tag_train AS listed USING (uid)
UNION ALL
SELECT 'transaction_train' AS table_name, count(*) AS n_events, count(DISTINCT uid) AS n_users,
       (SELECT count(*) FROM tag_train ANTI JOIN transaction_train USING (uid)) AS listed_without_events,
       count(DISTINCT uid) FILTER (listed.uid IS NULL) AS unlisted_users,
       count(*) FILTER (listed.uid IS NULL) AS unlisted_events,
       count(*) FILTER (day IS NULL) AS null_day_events,
       count(*) FILTER (NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')) AS bad_time_events
FROM transaction_train LEFT JOIN tag_train AS listed USING (uid)
UNION ALL
SELECT 'operation_test' AS table_name, count(*) AS n_events, count(DISTINCT uid) AS n_users,
       (SELECT count(*) FROM scoring_users ANTI JOIN operation_test USING (uid)) AS listed_without_events,
       count(DISTINCT uid) FILTER (listed.uid IS NULL) AS unlisted_users,
       count(*) FILTER (listed.uid IS NULL) AS unlisted_events,
       count(*) FILTER (day IS NULL) AS null_day_events,
       count(*) FILTER (NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')) AS bad_time_events
FROM operation_test LEFT JOIN scoring_users AS listed USING (uid)
UNION ALL
SELECT 'transaction_test' AS table_name, count(*) AS n_events, count(DISTINCT uid) AS n_users,
       (SELECT count(*) FROM scoring_users ANTI JOIN transaction_test USING (uid)) AS listed_without_events,
       count(DISTINCT uid) FILTER (listed.uid IS NULL) AS unlisted_users,
       count(*) FILTER (listed.uid IS NULL) AS unlisted_events,
       count(*) FILTER (day IS NULL) AS null_day_events,
       count(*) FILTER (NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')) AS bad_time_events
FROM transaction_test LEFT JOIN scoring_users AS listed USING (uid)
