"""End-to-end jobs.  Each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Functions ending in ``_job`` also write their outputs to a folder.
"""
