"""Streaming jobs that incrementally update tables as Parquet files arrive in a directory.

Each job processes the files available in `arrivals`, at most `files_per_batch` per micro-batch, then stops.
Progress is checkpointed in the workspace at `output_dir`, so the next run, whether scheduled or after a failure,
resumes without losing or duplicating rows.
"""
