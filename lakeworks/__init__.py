"""lakeworks: DataFrame-in, DataFrame-out operators and jobs for lake ETL on Spark.

Subpackages:
    functions  -- Column expressions (parsing, normalising, nested access).
    operators  -- Relational, window, cleansing, quality, privacy and ML operators.
    sources    -- Readers for files, databases, paged APIs and catalog tables.
    sinks      -- Writers and table maintenance (partitioned, bucketed, merged).
    plans      -- End-to-end jobs composed from the operators.
    streaming  -- Structured Streaming jobs.
"""

__version__ = "0.1.0"
