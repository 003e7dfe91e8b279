"""Column expressions built from Spark functions: parsing, defaults and similarity formulas."""
