-- List every account of the test logs as unlabelled, for runs that come without a scoring list.
SELECT uid, -1 AS tag FROM operation_test
UNION
SELECT uid, -1 AS tag FROM transaction_test
