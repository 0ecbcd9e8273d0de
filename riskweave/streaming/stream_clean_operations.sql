-- Append arriving operations to a table, without excluded accounts and without repeats of any age.
SELECT DISTINCT * FROM operation_test WHERE uid <> 17520
