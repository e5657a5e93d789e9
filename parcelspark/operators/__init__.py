"""DataFrame operators: each takes DataFrames and returns the next DataFrame."""
