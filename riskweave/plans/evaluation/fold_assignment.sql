-- Cut the labelled accounts into unshuffled folds, both plainly and within each class.
SELECT uid, tag, (ntile(3) OVER (ORDER BY uid) - 1)::INT AS fold,
       (ntile(3) OVER (PARTITION BY tag ORDER BY uid) - 1)::INT AS stratified_fold
FROM tag_train
