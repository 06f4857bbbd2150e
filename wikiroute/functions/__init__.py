"""Column expressions: parsing of log fields and view ordering."""
