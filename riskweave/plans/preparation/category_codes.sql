-- Number the values of every category of both training logs, and write this code book.
WITH category_values AS (
    SELECT DISTINCT 'operation' AS log_name, attribute, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operation_train)
    UNPIVOT (value FOR attribute IN (COLUMNS(*)))
    UNION ALL
    SELECT DISTINCT 'transaction' AS log_name, attribute, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_train)
    UNPIVOT (value FOR attribute IN (COLUMNS(*)))
)
SELECT *, row_number() OVER (
    PARTITION BY log_name, attribute ORDER BY CASE WHEN attribute IN ('os', 'channel') THEN value::INT END, value
) - 1 AS code
FROM category_values
WHERE attribute NOT IN ('uid', 'day', 'time', 'success', 'trans_amt', 'bal')
