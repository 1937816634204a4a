"""Ready-made jobs: each takes a SparkSession and the folder holding the tables, reads what it
needs, and returns the result as a DataFrame. Some also carry result SQL (DuckDB dialect, over
views named like the tables) that states the same result, used by the test suite."""
