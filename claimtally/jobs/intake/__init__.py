"""Jobs that ingest the feeds and the rulebook into the state folder."""
