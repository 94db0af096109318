"""Batch jobs that write and maintain stored tables. Each is safe to rerun if interrupted."""
