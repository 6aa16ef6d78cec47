"""Column expressions. All use only built-in Spark functions and never fail on dirty input."""
