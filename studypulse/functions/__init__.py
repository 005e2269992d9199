"""Column expressions for text, dates and display formatting, using only built-in Spark functions."""
