SELECT * EXCLUDE (account_id) FROM credit_accounts
