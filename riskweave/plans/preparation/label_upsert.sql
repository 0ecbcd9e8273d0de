-- Merge label corrections into a stored label table; each account's last valid one wins.
WITH latest AS (
    SELECT uid, arg_max(tag, change_id) AS new_tag, max(change_id) AS change_id,
           count(DISTINCT change_id) AS n_changes
    FROM tag_changes WHERE tag IN (-1, 0, 1) GROUP BY uid
)
SELECT uid, coalesce(new_tag, tag) AS tag, tag AS previous_tag, change_id, coalesce(n_changes, 0) AS n_changes
FROM tag_train FULL JOIN latest USING (uid)
