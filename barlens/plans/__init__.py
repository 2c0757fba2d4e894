"""Named jobs over a folder of tables: each takes ``(spark, root)``.

``root`` holds the tables as ``<root>/<name>.parquet``. Jobs that write
take their output location from the session's shared folder unless one is
passed.
"""
