"""The agreement jobs.  Each public job takes ``(spark, source)`` where
``source`` is a folder holding the source tables as Parquet."""
