-- Count the hits and misses of each model's 0/1 decisions.
WITH scored AS (
    SELECT DISTINCT model, uid, score, tag FROM prior_scores JOIN tag_train USING (uid) WHERE score IS NOT NULL
)
SELECT model,
       count(*) FILTER (score > 0.5 AND tag = 1) AS true_positives,
       count(*) FILTER (score > 0.5 AND tag = 0) AS false_positives,
       count(*) FILTER (score <= 0.5 AND tag = 0) AS true_negatives,
       count(*) FILTER (score <= 0.5 AND tag = 1) AS false_negatives
FROM scored GROUP BY model
