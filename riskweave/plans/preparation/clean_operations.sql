-- Write both operation logs without excluded accounts and exact repeats, divided by split and day.
SELECT DISTINCT 'train' AS split, * FROM operation_train WHERE uid <> 17520
UNION ALL
SELECT DISTINCT 'test' AS split, * FROM operation_test WHERE uid <> 17520
