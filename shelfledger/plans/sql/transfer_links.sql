SELECT * FROM transfer_reconciliation WHERE origin IS NOT NULL AND destination IS NOT NULL
