"""Predefined reports and pipelines.

Each plan is a function that takes a SparkSession and a ``data_dir`` (an export directory or a warehouse)
and returns a DataFrame. Other parameters default to the values in :mod:`pawledger.plans.defaults`.

``data_dir`` is read-only. Plans that write data take an output path parameter, which defaults to a new
path in the session's shared scratch directory.
"""
