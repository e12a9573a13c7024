"""Structured Streaming jobs that keep results current while files arrive.

Each job reads a folder that delivered files land in, keeps its progress and state
in a checkpoint folder, and resumes from it after a stop: files already processed
are not read again and none are skipped. Sinks write through ``foreachBatch`` as
idempotent upserts, so a batch replayed after a failure leaves the same result.
"""
