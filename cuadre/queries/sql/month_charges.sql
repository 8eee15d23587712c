SELECT * FROM charge_ledger WHERE in_period
