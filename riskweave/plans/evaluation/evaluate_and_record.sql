-- Record each model's ROC AUC over stratified folds, and its decisions' weighted TPR over plain folds.
WITH scored AS (
    SELECT DISTINCT model, uid, score, tag FROM prior_scores JOIN tag_train USING (uid) WHERE score IS NOT NULL
),
folded AS (
    SELECT *, ntile(3) OVER (PARTITION BY model ORDER BY uid) AS fold,
           ntile(3) OVER (PARTITION BY model, tag ORDER BY uid) AS stratum
    FROM scored
),
areas AS (
    SELECT model, stratum, count(*) FILTER (tag = 1) AS n_positive, count(*) FILTER (tag = 0) AS n_negative,
           (sum(mid_rank * tag) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY model, stratum ORDER BY score)
                    + (count(*) OVER (PARTITION BY model, stratum, score) - 1) / 2 AS mid_rank
          FROM folded)
    GROUP BY model, stratum
),
points AS (
    SELECT *, row_number() OVER so_far AS place,
           sum(tag) OVER so_far / nullif(sum(tag) OVER (PARTITION BY model, fold), 0) AS tpr,
           sum(1 - tag) OVER so_far / nullif(sum(1 - tag) OVER (PARTITION BY model, fold), 0) AS fpr
    FROM folded
    WINDOW so_far AS (PARTITION BY model, fold ORDER BY score > 0.5 DESC, uid ROWS UNBOUNDED PRECEDING)
),
rates AS (
    SELECT model, fold,
           0.4 * first(tpr ORDER BY abs(fpr - 0.001), place) + 0.3 * first(tpr ORDER BY abs(fpr - 0.005), place)
           + 0.3 * first(tpr ORDER BY abs(fpr - 0.01), place) AS weighted_tpr
    FROM points WHERE fpr IS NOT NULL GROUP BY ALL
)
SELECT model, count(*) AS n_users,
       (SELECT CASE WHEN count(roc_auc) = 3 THEN avg(roc_auc) END FROM areas WHERE model = scored.model) AS roc_auc,
       (SELECT CASE WHEN count(weighted_tpr) = 3 THEN avg(weighted_tpr) END
        FROM rates WHERE model = scored.model) AS weighted_tpr
FROM scored GROUP BY model
