-- Give every training payment its account's label, null for an unlabelled account.
SELECT * FROM transaction_train LEFT JOIN tag_train USING (uid)
