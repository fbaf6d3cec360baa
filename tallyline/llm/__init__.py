"""Text corpus preparation for LLM training: extraction, filtering, deduplication and sequence packing.

Each module provides a DataFrame operator and a job that applies it to a directory of stored tables.
Nothing else in the library depends on this package.
"""
