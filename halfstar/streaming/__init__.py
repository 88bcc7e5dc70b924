"""Structured Streaming jobs.

Each job starts its query and returns it. Checkpoints are stored under the job's output folder, so
restarting with the same folder resumes without data loss or duplicates. By default a job stops once
it has processed the available data; with a trigger interval in ``every``, such as "1 minute", it
keeps running.

Lookup joins run per micro-batch, so they adapt to each batch's join keys and skew.
"""
