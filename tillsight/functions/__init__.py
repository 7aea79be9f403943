"""Column expressions for parsing, exact monetary arithmetic, dates and floating-point handling."""
