"""Structured Streaming jobs that incrementally update tables as files arrive.

None uses a watermark, because late rows must still update the results for their date. The state
store therefore holds only state bounded by the number of grid cells and dates. Anything that grows
with row count goes in the partitioned result table, where a batch reads only affected partitions.
"""
