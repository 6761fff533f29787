"""Warehouse storage: the catalog, the month-partitioned fact table and the load ledger."""
