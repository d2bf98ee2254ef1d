"""Column expressions: text handling, the dump record format and the catalog's business rules."""
