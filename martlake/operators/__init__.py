"""Relational operators the warehouse is built from: keyed upsert and column checks."""
