"""Reports on the integrity of the stored tables and on the audit trail."""
