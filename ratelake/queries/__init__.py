"""Entry points that run each job and report on a folder of tables, as `query(spark, data_dir)`.

Queries that write output use a new folder under `spark.checkpoint.dir` and return the data read
back from it. To write to a persistent lake, call the functions in `ratelake.jobs` with its path.
"""
