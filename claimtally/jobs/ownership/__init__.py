"""Jobs that update payment ownership and maintain its audit trail."""
