"""Column expressions: dates, hashes, p-values and text formats."""
