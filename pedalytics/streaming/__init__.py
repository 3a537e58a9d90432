"""Structured Streaming jobs: feed ingest, trip roll-up, alerts and request
attribution.  Each keeps a checkpoint and writes replay-safe sinks, so a
restart or a replayed micro-batch neither loses nor repeats rows."""
