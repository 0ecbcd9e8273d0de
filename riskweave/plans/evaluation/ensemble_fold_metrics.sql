-- Validate the blend of the delivered scores fold by fold, and record its mean metrics.
WITH blends AS (
    SELECT uid, round(avg(score), 9) AS score FROM (SELECT DISTINCT * FROM prior_scores) GROUP BY uid
),
scored AS (
    SELECT * FROM (SELECT *, ntile(3) OVER (ORDER BY uid) - 1 AS fold FROM tag_train) JOIN blends USING (uid)
    WHERE score IS NOT NULL
),
areas AS (
    SELECT fold, count(*) FILTER (tag = 1) AS n_positive, count(*) FILTER (tag = 0) AS n_negative,
           (sum(mid_rank * tag) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY fold ORDER BY score)
                    + (count(*) OVER (PARTITION BY fold, score) - 1) / 2 AS mid_rank
          FROM scored)
    GROUP BY fold
),
points AS (
    SELECT *, row_number() OVER so_far AS place,
           sum(tag) OVER so_far / nullif(sum(tag) OVER (PARTITION BY fold), 0) AS tpr,
           sum(1 - tag) OVER so_far / nullif(sum(1 - tag) OVER (PARTITION BY fold), 0) AS fpr
    FROM scored
    WINDOW so_far AS (PARTITION BY fold ORDER BY score DESC, uid ROWS UNBOUNDED PRECEDING)
),
rates AS (
    SELECT fold,
           0.4 * first(tpr ORDER BY abs(fpr - 0.001), place) + 0.3 * first(tpr ORDER BY abs(fpr - 0.005), place)
           + 0.3 * first(tpr ORDER BY abs(fpr - 0.01), place) AS weighted_tpr
    FROM points WHERE fpr IS NOT NULL GROUP BY ALL
),
per_fold AS (
    SELECT fold::VARCHAR AS fold, coalesce(n_positive + n_negative, 0) AS n_users, roc_auc, weighted_tpr
    FROM range(3) folds (fold) LEFT JOIN areas USING (fold) LEFT JOIN rates USING (fold)
)
SELECT * FROM per_fold
UNION ALL
SELECT 'mean', sum(n_users)::BIGINT, CASE WHEN count(roc_auc) = 3 THEN avg(roc_auc) END,
       CASE WHEN count(weighted_tpr) = 3 THEN avg(weighted_tpr) END
FROM per_fold
