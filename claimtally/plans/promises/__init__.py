"""Reports on promise kept rates and debtors' time to pay."""
