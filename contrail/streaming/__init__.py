"""Structured Streaming jobs (daily KPIs, de-duplication, landing monitor, restartable
Bronze ingest) and runnable queries that stream a source table to completion."""
