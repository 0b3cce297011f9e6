"""viewscope: audience analytics for TV-streaming logs on Apache Spark.

The package turns raw viewing, search, contract and registration records into
per-customer profile tables, and ships the reusable DataFrame operators the
jobs are built from (data-quality checks, reshaping, incremental loads,
slowly changing history).

Layout:

* ``functions``  -- Column-level helpers (cleaning, lenient parsing, keys).
* ``operators``  -- table-level operators over any DataFrame.
* ``sources``    -- readers, bronze landing, catalog registration, publishing.
* ``plans``      -- the audience model: cleaning, metrics and marts.
* ``streaming``  -- Structured Streaming versions of ingestion and dedup.
* ``jobs``       -- one function ``(spark, root)`` per named job over a folder
  of raw tables, plus the reference SQL used to test them.
"""

__version__ = "0.1.0"
