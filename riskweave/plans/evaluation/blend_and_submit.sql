-- Average the models' scores, and submit each model and the blend for exactly the accounts to score.
SELECT uid, count(score) AS n_models, avg(score) AS tag
FROM scoring_users LEFT JOIN (SELECT DISTINCT * FROM prior_scores) USING (uid)
GROUP BY uid
