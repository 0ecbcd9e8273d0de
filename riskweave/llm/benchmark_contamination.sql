WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n FROM shingles WHERE is_item
), contained AS (
    SELECT id AS doc_id, count(*) / n AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, n HAVING 5 * count(*) >= 4 * n
), findings AS (
    SELECT doc_id, count(*) AS n_items, max(containment) AS containment FROM contained GROUP BY doc_id
)
SELECT doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0)::INTEGER AS n_items, coalesce(containment, 0) AS containment
FROM documents LEFT JOIN findings USING (doc_id)
