"""Runnable jobs.  Each public job takes ``(spark, tables)`` where ``tables`` is
the folder holding the Parquet tables, plus keyword parameters, and returns a
DataFrame.  Jobs that write put their output in a fresh folder under the
session's shared checkpoint folder unless an output folder is given."""
