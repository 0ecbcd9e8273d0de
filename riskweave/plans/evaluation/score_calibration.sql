-- Compare each model's scores with the observed risk, to see whether their plain mean is a fair blend.
WITH scored AS (
    SELECT DISTINCT model, uid, score, tag FROM prior_scores JOIN tag_train USING (uid) WHERE score IS NOT NULL
)
SELECT model, least(floor(score * 10), 9)::INT AS band, count(*) AS n_users,
       avg(score) AS mean_score, avg(tag) AS tag_rate
FROM scored GROUP BY ALL
