"""Reports: read-only queries over an input or state directory."""
