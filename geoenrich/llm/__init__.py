"""Operators that prepare text for training language models: filters, deduplication and formats.

Nothing else in the library depends on this package. See `corpus` for how all operators handle
nulls, duplicate rows and extra columns.
"""
