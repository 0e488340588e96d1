"""Jobs that write monthly summaries for payroll and clients."""
