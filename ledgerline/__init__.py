"""ledgerline: keyed event logs and the tables built from them, as Spark jobs.

Every job is a plain function over DataFrames. Logs are DataFrames with the
columns of a message log (``key``, ``value``, ``partition``, ``offset``,
``timestamp``); tables are DataFrames with a list of key columns. Batch and
Structured Streaming share the same column expressions.
"""

__all__ = ["session"]
