"""Whole queries over the input tables: each takes ``(spark, base_dir)``.

``base_dir`` is the folder holding the input tables; results are
DataFrames.  Jobs whose purpose is to write a table write it to a fresh
folder under the session's shared folder and return what they wrote.
"""
