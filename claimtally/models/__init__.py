"""Statistical models of debtors, clients and agents."""
