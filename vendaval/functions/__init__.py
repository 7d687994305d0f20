"""Column expressions for text cleaning, parsing, status mapping, dates and row validation."""
