-- Find each model's cut-off and detection rate at low false-positive rates.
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
targets AS (
    SELECT *, unnest([1, 5, 10]) AS target_per_mille FROM points
),
nearest AS (
    SELECT * FROM targets WHERE tpr IS NOT NULL AND fpr IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model, target_per_mille ORDER BY abs(fpr - target_per_mille / 1000), place) = 1
)
SELECT model, target_per_mille, nearest.place, nearest.score, nearest.tpr, nearest.fpr
FROM (SELECT DISTINCT model, target_per_mille FROM targets) LEFT JOIN nearest USING (model, target_per_mille)
