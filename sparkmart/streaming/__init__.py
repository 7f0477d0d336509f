"""Structured Streaming jobs: incremental file pick-up and continuously maintained metrics.

Every job reads a folder of Parquet files as a stream, keeps its state in
the checkpoint folder it is given, and writes idempotently (each
micro-batch replaces its own output folder), so a restarted job resumes
where it stopped without double counting.  Results are read back with the
matching ``read_*`` function, which folds the per-batch outputs.
"""
