"""adlens: advertising-log analytics and audience profiling on Spark.

The package turns real-time-bidding logs into typed Parquet, reports a
nine-measure ad funnel by many dimensions, builds weighted tag profiles per
device user, merges device ids into people with connected components, and
enriches coordinates with business areas.  Every operator is a function from
DataFrames to DataFrames built from Spark's own column expressions.
"""

__version__ = "0.1.0"
