"""Whole jobs over a folder of input tables.

Every job function takes ``(spark, root, ...)`` where ``root`` is the folder
holding the input tables as ``<name>.parquet``, and returns a DataFrame.
Jobs that must leave files behind write them under a fresh folder in the
cluster's shared checkpoint folder and return what they read back.
"""
