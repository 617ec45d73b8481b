"""End-to-end jobs. Each job is a function of ``(spark, data_dir)`` that reads
the named tables from ``data_dir`` and returns its result as a DataFrame;
jobs that keep tables write them under a fresh run folder of the session's
checkpoint directory (see :mod:`txnrisk.session`)."""
