"""Structured Streaming jobs: continuous ingestion, counts, audits and the
incrementally maintained active-customer product.

Every job keeps its progress and state in a checkpoint folder, writes through
an exactly-once sink (a file sink, or ``foreachBatch`` writing by batch id, so
that a replayed batch changes nothing), and can be run continuously or with
``availableNow`` to drain what has landed and stop.
"""
