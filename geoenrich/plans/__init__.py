"""Built-in queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that write output use a new directory under the session's shared scratch directory, and
return the data read back from it. For each module, NAME_sql holds the equivalent DuckDB SQL.
"""
