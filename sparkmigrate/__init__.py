"""Rule-driven bulk migration and reconciliation of digitisation-workflow records on Spark.

Process exports (XML), METS metadata files, a folder listing and an infrastructure upload are read
into DataFrames; ordered rule tables rewrite references, properties, workflow steps and metadata;
the result is reconciled against the target installation's catalog by natural key, creating only
what is missing, and written as related tables with one outcome row per export folder.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
