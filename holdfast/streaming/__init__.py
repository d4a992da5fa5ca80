"""Structured Streaming jobs that incrementally update output tables.

Rows may arrive months late and must still be counted, so the jobs set no watermark. State is stored in RocksDB as one
small row per key. Each job writes its checkpoint and tables under one output directory, and resumes from there without
losing or duplicating rows.
"""
