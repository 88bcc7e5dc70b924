"""Batch jobs. Each takes its inputs as DataFrames and publishes tables under an output folder."""
