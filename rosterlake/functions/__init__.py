"""Column expressions for string parsing, month arithmetic and business labels."""
