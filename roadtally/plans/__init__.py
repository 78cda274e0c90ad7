"""Runnable jobs, grouped by audience.

Every job takes `(spark, data_dir)` and returns a DataFrame. `data_dir` contains the input tables.
Jobs that write output also accept `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Most jobs have a `.sql` file in the same package that defines the expected result.
"""
