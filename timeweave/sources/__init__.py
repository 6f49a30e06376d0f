"""Reading the source tables, extracts and code lookups."""
