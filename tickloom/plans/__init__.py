"""Spark jobs. Each takes a session and a directory of market tables, and returns a DataFrame.

Jobs that write also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning with the same directory resumes or idempotently repeats the job.

Each module ``x`` has a companion ``x_sql`` with equivalent DuckDB queries for the tests.
"""
