"""claimscope: a PySpark engine for auditing subsidy claims against licensed limits.

The library turns raw, text-typed landing data into audit findings:

* ``claimscope.functions`` - column expressions that read dirty text (numbers,
  money, dates, month keys, regions) and split CSV lines, all JVM-side.
* ``claimscope.sources`` - readers for the raw tables and landing files, and a
  small versioned Parquet table store used for reports and raw layers.
* ``claimscope.operators`` - DataFrame -> DataFrame operators: loading policies,
  profiling, the capacity audit, the star schema with Type 2 history,
  table history and usage reports.
* ``claimscope.plans`` - end-to-end jobs over a folder of tables; each takes
  ``(spark, tables_dir)`` and returns a DataFrame.
* ``claimscope.streaming`` - Structured Streaming ingest and a breach monitor.
"""

__version__ = "0.1.0"
