"""Whole jobs over a folder of tables, one module per business area.

Each public job takes ``(spark, base_dir)`` where ``base_dir`` holds one
``<table>.parquet`` per input table, and returns a DataFrame.  Jobs that also
write outputs take an output root and publish new versions under it.
"""
