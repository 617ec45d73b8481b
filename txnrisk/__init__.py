"""txnrisk: fraud analytics over labelled card-payment tables on Apache Spark.

The package is a library of DataFrame operators and Spark ML pipelines:

* ``sources``   — reading the transaction tables, raw CSV drops, staging and keyed upserts.
* ``functions`` — small column expressions shared by the operators (hash buckets,
  exact rounding, missing-value tests, cell values).
* ``operators`` — relational steps, profiling and cleaning, fraud-rate reports,
  feature encoding, sampling, model fitting, tuning and evaluation metrics.
* ``plans``     — end-to-end jobs that chain operators from raw tables to reports,
  each a function of ``(spark, data_dir)``.
* ``streaming`` — Structured Streaming jobs for arriving transactions.
"""

__version__ = "0.1.0"
