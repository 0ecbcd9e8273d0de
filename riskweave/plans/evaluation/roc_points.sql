-- Trace each model's ROC curve, one point per account.
WITH scored AS (
    SELECT DISTINCT model, uid, score, tag FROM prior_scores JOIN tag_train USING (uid) WHERE score IS NOT NULL
),
points AS (
    SELECT *, row_number() OVER so_far AS place,
           sum(tag) OVER so_far / nullif(sum(tag) OVER (PARTITION BY model), 0) AS tpr,
           sum(1 - tag) OVER so_far / nullif(sum(1 - tag) OVER (PARTITION BY model), 0) AS fpr
    FROM scored
    WINDOW so_far AS (PARTITION BY model ORDER BY score DESC, uid ROWS UNBOUNDED PRECEDING)
)
SELECT model, uid, place, score, tag,
       (sum(tag) OVER (PARTITION BY model ORDER BY place))::BIGINT AS true_positives,
       place - true_positives AS false_positives, tpr, fpr
FROM points
