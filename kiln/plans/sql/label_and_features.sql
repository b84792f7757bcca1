SELECT default_payment_next_month AS label, * EXCLUDE (account_id, default_payment_next_month)
FROM credit_accounts
