"""Structured Streaming jobs: the same transforms as the batch jobs, run continuously.

Every query checkpoints its progress, and every sink is idempotent: file
sinks commit through their own log, and ``foreachBatch`` sinks write each
micro-batch into partitions keyed by the batch id with dynamic partition
overwrite, so a replayed batch replaces its own output instead of adding
to it.
"""
