"""Reports on how promises are matched to payments."""
