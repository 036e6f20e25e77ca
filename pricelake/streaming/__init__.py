"""Structured Streaming versions of the price and master loads.

Each stream reads a folder of staged Parquet or delivered files, keeps its
progress in a checkpoint under the shared folder and writes through
``foreachBatch`` into versioned tables. Every batch write is idempotent, so
a batch that Spark replays after a restart changes nothing twice.
"""
