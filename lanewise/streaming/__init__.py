"""Structured Streaming jobs that process Parquet files as they arrive in a directory.

None of the jobs uses a watermark, so late-arriving rows are never dropped.
"""
