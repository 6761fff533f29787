"""Text corpus preparation for language model training: extract, filter, deduplicate and pack.

Nothing else in farelake imports this package. Spark handles partitioning, shuffles and joins;
within a task, NumPy processes one bounded block of rows at a time.
"""
