"""Structured Streaming versions of the running counts, the live top list and file ingestion.

Every job reads its input as a stream, keeps progress and state in a checkpoint folder, and writes
each micro-batch through ``foreachBatch`` into a folder named after the batch id. Replaying a batch
after a failure overwrites that folder, so output is exactly once across stops and restarts.
"""
