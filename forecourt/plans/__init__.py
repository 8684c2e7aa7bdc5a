"""Named queries. Each takes ``(spark, root)``, reads tables under ``root`` and returns a DataFrame.

Queries never modify ``root``: those that run a job direct its writes to a temporary location. Each
module's companion ``*_sql`` module holds the equivalent DuckDB SQL, used as a reference in tests.
"""
