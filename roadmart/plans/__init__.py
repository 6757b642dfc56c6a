"""Spark jobs, with one package per subject area.

In each package, the topic modules implement the logic as functions of DataFrames and directories. `queries` exposes
each job as a function of `(spark, data_dir)` over the input tables, and `sql` has the equivalent plain SQL for tests.
"""
