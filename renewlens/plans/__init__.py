"""Jobs: read a delivery of billing logs, run operators, store the results.

Every job takes a Spark session and the folder holding the delivery's logs
(``payment_log.parquet``, ``payment_log_v2.parquet`` and, for corrections,
``payment_log_late.parquet``) and returns a DataFrame.
"""
