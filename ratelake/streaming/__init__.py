"""Structured Streaming jobs that keep lake tables up to date.

Rows can arrive days late and must not be dropped, so no job uses a watermark. State that would grow
without bound in a state store is kept in partitioned tables instead, and each micro-batch rewrites
only the affected partitions. Each job returns a writer; the caller sets the trigger and starts it.
"""
