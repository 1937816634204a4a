"""DataFrame -> DataFrame transforms. Each takes the input tables as DataFrames and returns a lazy
result; none collects rows to the Spark driver except small, bounded planning values (quantile
bounds of a key, a capture point)."""
