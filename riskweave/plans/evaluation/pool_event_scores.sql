-- Average each account's event scores over both logs together, and submit the result.
SELECT uid, count(score) AS n_scored, avg(score) AS tag FROM prior_event_scores GROUP BY uid
