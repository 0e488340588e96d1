"""Jobs that calculate and store commission."""
