-- Compute the exact ROC AUC and weighted detection rate of each log's event scores.
WITH scored AS (
    SELECT * FROM prior_event_scores JOIN tag_train USING (uid) WHERE score IS NOT NULL
),
areas AS (
    SELECT log_name, count(*) FILTER (tag = 1) AS n_positive, count(*) FILTER (tag = 0) AS n_negative,
           (sum(mid_rank * tag) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY log_name ORDER BY score)
                    + (count(*) OVER (PARTITION BY log_name, score) - 1) / 2 AS mid_rank
          FROM scored)
    GROUP BY log_name
),
points AS (
    SELECT *, row_number() OVER so_far AS place,
           sum(tag) OVER so_far / nullif(sum(tag) OVER (PARTITION BY log_name), 0) AS tpr,
           sum(1 - tag) OVER so_far / nullif(sum(1 - tag) OVER (PARTITION BY log_name), 0) AS fpr
    FROM scored
    WINDOW so_far AS (PARTITION BY log_name ORDER BY score DESC, uid ROWS UNBOUNDED PRECEDING)
),
rates AS (
    SELECT log_name,
           0.4 * first(tpr ORDER BY abs(fpr - 0.001), place) + 0.3 * first(tpr ORDER BY abs(fpr - 0.005), place)
           + 0.3 * first(tpr ORDER BY abs(fpr - 0.01), place) AS weighted_tpr
    FROM points WHERE fpr IS NOT NULL GROUP BY ALL
)
SELECT log_name, n_positive + n_negative AS n_events, roc_auc, weighted_tpr
FROM areas LEFT JOIN rates USING (log_name)
