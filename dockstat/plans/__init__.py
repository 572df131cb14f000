"""End-to-end jobs: one function per query, from a data folder to a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters, reads the
tables it needs from ``data_dir``, and returns a lazy DataFrame. Jobs whose
purpose includes writing a table write it to a fresh folder under the
cluster's shared scratch space and return what they read back, so the
result reflects what was stored.
"""
