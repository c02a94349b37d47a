"""Logical plans of the warehouse: staging, models, reports, checks and daily."""
