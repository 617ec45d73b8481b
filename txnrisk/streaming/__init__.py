"""Structured Streaming jobs over arriving transactions.

* :mod:`txnrisk.streaming.arrivals` — the declared schema and the file stream reader.
* :mod:`txnrisk.streaming.first_delivery` — exactly-once append of each
  transaction's first delivery, used by the ingest and alert jobs.
* :mod:`txnrisk.streaming.jobs` — ingest, fraud alerts and hourly volume.
"""
