-- Compute each model's weighted detection rate, on its probabilities and on its 0/1 decisions.
WITH scored AS (
    SELECT DISTINCT model, uid, score, tag FROM prior_scores JOIN tag_train USING (uid) WHERE score IS NOT NULL
),
points AS (
    SELECT *, row_number() OVER so_far AS place,
           sum(tag) OVER so_far / nullif(sum(tag) OVER (PARTITION BY model), 0) AS tpr,
           sum(1 - tag) OVER so_far / nullif(sum(1 - tag) OVER (PARTITION BY model), 0) AS fpr
    FROM scored
    WINDOW so_far AS (PARTITION BY model ORDER BY score DESC, uid ROWS UNBOUNDED PRECEDING)
),
hard_points AS (
    SELECT *, row_number() OVER so_far AS place,
           sum(tag) OVER so_far / nullif(sum(tag) OVER (PARTITION BY model), 0) AS tpr,
           sum(1 - tag) OVER so_far / nullif(sum(1 - tag) OVER (PARTITION BY model), 0) AS fpr
    FROM scored
    WINDOW so_far AS (PARTITION BY model ORDER BY score > 0.5 DESC, uid ROWS UNBOUNDED PRECEDING)
),
soft AS (
    SELECT model,
           0.4 * first(tpr ORDER BY abs(fpr - 0.001), place) + 0.3 * first(tpr ORDER BY abs(fpr - 0.005), place)
           + 0.3 * first(tpr ORDER BY abs(fpr - 0.01), place) AS weighted_tpr
    FROM points WHERE fpr IS NOT NULL GROUP BY ALL
),
hard AS (
    SELECT model,
           0.4 * first(tpr ORDER BY abs(fpr - 0.001), place) + 0.3 * first(tpr ORDER BY abs(fpr - 0.005), place)
           + 0.3 * first(tpr ORDER BY abs(fpr - 0.01), place) AS weighted_tpr
    FROM hard_points WHERE fpr IS NOT NULL GROUP BY ALL
)
SELECT model, n_users, soft.weighted_tpr, hard.weighted_tpr AS weighted_tpr_hard
FROM (SELECT model, count(*) AS n_users FROM scored GROUP BY model)
LEFT JOIN soft USING (model) LEFT JOIN hard USING (model)
