"""Business jobs built from the operators: premium facts, accrual, reports, audits and the loss ledger."""
