"""Column expressions: tokenisers, web-log fields, unit conversions and report formats."""
