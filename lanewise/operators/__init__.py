"""Transformations from DataFrames to DataFrames. None of them writes a job's output."""
