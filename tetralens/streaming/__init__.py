"""Structured Streaming versions of the reports that benefit from incremental updates.

No job uses a watermark, because late rows must be counted and duplicates dropped no matter how
late they arrive. State therefore grows with the number of distinct keys. State rows are kept
narrow, distributed across all partitions by id, and stored on disk in RocksDB.
"""
