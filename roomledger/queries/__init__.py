"""Predefined jobs. Each takes a SparkSession and a dataset folder and returns a DataFrame.

The folder holds the tables of :class:`roomledger.sources.dataset.Dataset` and is read-only: a job
that writes gets its own :class:`~roomledger.queries.workspace.Workspace`. Modules whose names
end in ``_sql`` provide independent reference implementations in DuckDB SQL.
"""
