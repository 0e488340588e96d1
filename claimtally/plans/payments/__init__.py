"""Reports on payment patterns by matter and client."""
