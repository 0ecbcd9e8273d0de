-- Weight the labelled accounts so that both classes count the same.
SELECT uid, tag, count(*) OVER () / (count(DISTINCT tag) OVER () * count(*) OVER (PARTITION BY tag)) AS weight
FROM tag_train
