"""Built-in queries over a data directory. Each is a function (spark, data_dir) -> DataFrame.

A query that wraps a batch or streaming job runs it end to end in scratch directories and returns
its output. The `<QUERY>_SQL` constant next to a query is an independent reference implementation
in DuckDB SQL, over views named after the tables; the tests compare the two results.
"""
