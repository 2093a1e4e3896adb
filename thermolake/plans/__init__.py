"""Preconfigured pipelines that run the jobs and operators on a directory of stored tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns its result. Plans that write
output use shared scratch storage and return the data read back from it.
"""
