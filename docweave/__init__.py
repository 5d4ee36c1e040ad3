"""docweave: turn relational agreement tables into nested XML documents with Spark.

The package is a set of plain functions over DataFrames and Columns:

* ``sources``   -- loading tables under declared schemas, record files, document stores
* ``functions`` -- Column expressions (code lists, ranges, labels, XML text)
* ``operators`` -- reusable DataFrame operators (latest-per-key, cohorts, validation)
* ``plans``     -- the agreement jobs: header, coverage, product sections, documents,
  delivery and queue workflow, data-quality reports
* ``streaming`` -- Structured Streaming forms of the history, receipt and queue jobs

Every job takes ``(spark, source)`` where ``source`` is a folder of Parquet tables.
"""

__version__ = "0.1.0"
