"""Marketplace warehouse on Spark.

Loads operational tables and CSV feeds into dated snapshots, keeps keyed
landing tables current with upserts, models orders, items, payments,
customers, products and sellers as a star schema, checks its keys and
relationships, and answers the business questions as DataFrame functions.
"""

__version__ = "0.1.0"
