"""Runnable jobs: each reads the tables of a folder and returns its result as a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds the tables as ``<name>.parquet``. Jobs that
publish tables write them below the session's shared checkpoint folder.
"""
