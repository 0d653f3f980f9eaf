"""Jobs that keep per-post results current as post versions arrive.

``jobs``      Structured Streaming jobs over a folder of arriving files
``merge``     merge of daily arrival batches into the current-posts table
``tables``    the Parquet tables behind both: one partition a batch, read as the latest version of each key
"""
