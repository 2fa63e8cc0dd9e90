"""Runnable jobs over a folder of input tables, one function per job.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame.
"""
