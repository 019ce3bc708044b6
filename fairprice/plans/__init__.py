"""End-to-end jobs over a folder of tables, one per named query."""
