-- Write both payment logs without excluded accounts and exact repeats, divided by split and day.
SELECT DISTINCT 'train' AS split, * FROM transaction_train WHERE uid <> 17520
UNION ALL
SELECT DISTINCT 'test' AS split, * FROM transaction_test WHERE uid <> 17520
