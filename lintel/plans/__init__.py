"""Spark jobs for the home price analysis. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write output also accept `out_dir`, which defaults to a directory under
`spark.checkpoint.dir` keyed by the job and the current state of its inputs. Modules ending in
`_sql` contain independent DuckDB reference queries that the tests compare with the Spark results.
"""
