"""basketcast: next-day purchase forecasting on Spark.

The library turns an e-commerce behaviour log (users viewing, favouriting,
carting and buying items) into the tables a next-day purchase model needs,
trains and evaluates gradient-boosted trees with MLlib, scores recent
(user, item) pairs and exports the pairs expected to buy.  Every stage is a
plain function over Spark DataFrames so that Catalyst sees one plan per job.

Sub-packages:

* ``sources``   - reading the log tables, raw log files and CSV sinks
* ``functions`` - column expressions (hour parsing, features, hashing, metrics)
* ``operators`` - relational building blocks (cleaning, rollups, examples,
  sampling, reports, approximate statistics, submission scoring)
* ``plans``     - model fitting, evaluation and the end-to-end forecasts
* ``streaming`` - Structured Streaming versions of the ingest and rollups
* ``jobs``      - named jobs that read a folder of tables and return a DataFrame
"""

__version__ = "0.1.0"
