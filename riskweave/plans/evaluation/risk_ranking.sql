-- Order the accounts to score by blended risk, unscored ones last, as a queue for investigators.
WITH blends AS (
    SELECT uid, round(avg(score), 9) AS score FROM (SELECT DISTINCT * FROM prior_scores) GROUP BY uid
)
SELECT uid, score, row_number() OVER (ORDER BY score DESC NULLS LAST, uid) AS place
FROM scoring_users LEFT JOIN blends USING (uid)
