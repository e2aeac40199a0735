"""Structured Streaming jobs.  Every job reads files as they land, processes each
micro-batch with ``foreachBatch`` into idempotent outputs (keyed merges, or
per-batch partitions that a replay overwrites), and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off."""
