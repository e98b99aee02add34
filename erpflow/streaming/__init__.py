"""Structured Streaming jobs over the polled ledger (mirror, deduplicated append, outbox)."""
