"""Parse text dumps into records and typed tables, and validate their format."""
