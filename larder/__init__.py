"""larder: order and customer analytics for an online food shop, on Apache Spark.

The package cleans raw customer and order exports and loads them as tables,
answers dashboard revenue questions, builds a per-customer feature table and
trains repeat-customer classifiers with Spark MLlib.

Layout:

* ``larder.sources``   - reading the stored tables and exports, CSV files, an
  atomic versioned table store.
* ``larder.functions`` - column expressions: missing-value tokens, text
  parsing, calendar weeks.
* ``larder.operators`` - DataFrame-to-DataFrame building blocks (cleaning,
  joins, reporting, quantiles, features, audits, metrics, models).
* ``larder.plans``     - the jobs a team runs: each takes a SparkSession and the
  folder holding the tables, and returns a DataFrame.
* ``larder.streaming`` - incremental ingest of order export files.
"""

__version__ = "0.1.0"
