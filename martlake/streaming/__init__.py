"""Structured Streaming jobs: run-by-run landing upserts and a live monthly order count."""
