"""Models fitted on lake tables. Training runs in Spark; only model parameters are collected."""
