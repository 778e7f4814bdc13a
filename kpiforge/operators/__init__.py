"""Analytics operators: plain functions that take and return Spark DataFrames."""
