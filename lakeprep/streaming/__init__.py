"""Structured Streaming jobs.

Each job reads files as they land, keeps progress and operator state in a
checkpoint folder, and writes every micro-batch with ``foreachBatch`` into a
batch-partitioned change log.  A batch replayed after a failure rewrites only
its own partition (dynamic partition overwrite), so restarts neither lose nor
double-count rows.  Readers resolve the change log into the current table.
"""
