"""Batch jobs that write to the lake. Each can be rerun and takes its paths as arguments."""
