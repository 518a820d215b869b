"""Entry points that run each job and report on the platform's tables, given `(spark, data_dir)`.

Plans treat `data_dir` as read-only. Those that need stores create them in a new directory under
`spark.checkpoint.dir` and return the results read back from there.
"""
