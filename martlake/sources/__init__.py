"""Scans, sources and sinks: operational tables, JDBC extracts, HTTP CSV feeds and the warehouse."""
