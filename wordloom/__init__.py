"""wordloom: text mining of short-post corpora as Spark DataFrame jobs.

Every operator is a plain function from DataFrames to a DataFrame. Operators
never collect corpus-sized data, and take lexicons and models as ordinary tables, so
the same code runs on a laptop or on a cluster.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]
