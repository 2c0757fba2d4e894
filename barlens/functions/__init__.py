"""Column expressions for dates and prices."""
