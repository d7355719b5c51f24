"""Column expressions: paths, CSV record fields, value checks and text forms."""
