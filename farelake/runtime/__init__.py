"""Spark runtime utilities: sessions, shared storage, concurrency and size checks."""
