"""pricelake: load, audit and report daily market data with Spark.

The package turns delivered CSV feeds of a security master and daily price bars
into typed, validated tables and reports trailing-year price statistics. Every
step is a DataFrame transformation, so the work is planned by Catalyst and runs
on however many executors the session has.

Layout:

- ``functions``: column expressions for parsing staged text (ids, numbers,
  dates, timestamps), symbol keys and declared widths.
- ``sources``: delivered feed files (ZIP or plain CSV) and the versioned table
  store used for atomic writes.
- ``operators``: typing, symbol resolution, audits, constraint checks, reports,
  symbol history, approximate summaries and outlier scoring.
- ``plans``: multi-step loads (master upsert, price load, merges, daily load).
- ``streaming``: Structured Streaming versions of the price and master loads.
- ``jobs``: one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
