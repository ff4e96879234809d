"""fleetstats: Spark-native reliability analytics for hard-disk fleet telemetry.

The library turns daily SMART readings of a disk fleet into reliability
reports: vault-days with clustered failures, the models and vaults that fail
most, and the power-on hours of failed versus healthy disks. It ingests raw
landing CSV files into a typed curated table, merges late and re-sent
readings, keeps reports current from a stream of landing files, and publishes
results to CSV folders, document stores and wide-column stores.

Every report is a lazy ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation before each shuffle.

Layout:

* ``functions`` - column expressions: reading-time parsing, day formats, text
  parsing rules, sort keys.
* ``sources`` - readers for the curated history, landing lines and result
  folders, and the normalization to canonical observation rows.
* ``operators`` - reusable table operators: failure counts, newest reading per
  disk, top-k, approximate and exact quantiles, consecutive-day runs, merge.
* ``plans`` - the reports and jobs, each with a ``(spark, data_dir)`` entry.
* ``sinks`` - CSV, document, wide-column and versioned table writers.
* ``streaming`` - Structured Streaming jobs over landing files.
"""

__version__ = "0.1.0"
