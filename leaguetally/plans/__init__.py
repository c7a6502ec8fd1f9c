"""Predefined queries over a directory of league tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write output accept
an optional ``storage`` directory, which defaults to a new directory in the shared scratch space.
"""
