"""Batch jobs. Each takes ``(spark, input_dir)`` and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``.sql`` files next to the jobs are reference implementations in plain
DuckDB SQL, and the tests compare the results of the two.
"""
