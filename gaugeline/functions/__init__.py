"""Column expressions for JSON fields, exact decimals, timestamps, sensor physics and display codes."""
