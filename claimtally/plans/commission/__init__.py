"""Reports on agent commission and the factors that determine it."""
