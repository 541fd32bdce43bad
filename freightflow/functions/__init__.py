"""Column expressions for record parsing, package weights, lane balance, dates and seeded random values."""
