"""Structured Streaming versions of the incremental jobs.

Every job reads a table as a stream of Parquet files and reduces each
micro-batch to partial results on the result's own keys.  These are written in
batches and combined on reading, so late rows count however late they are, and
no state grows in the executors' memory.
"""
