-- Compute each model's exact area under the ROC curve.
WITH scored AS (
    SELECT DISTINCT model, uid, score, tag FROM prior_scores JOIN tag_train USING (uid) WHERE score IS NOT NULL
)
SELECT model, count(*) FILTER (tag = 1) AS n_positive, count(*) FILTER (tag = 0) AS n_negative,
       (sum(mid_rank * tag) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc
FROM (SELECT *, rank() OVER (PARTITION BY model ORDER BY score)
                + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mid_rank
      FROM scored)
GROUP BY model
