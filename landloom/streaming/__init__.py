"""Structured Streaming jobs that incrementally update stored results from incoming feeds.

Late rows are never dropped from these feeds, so watermarks only trigger event-time deadlines, and
state is kept off-heap in RocksDB. Each job stores its checkpoint next to its results and resumes
when restarted with the same ``output``. Micro-batches replayed after a restart are detected and
not applied twice.
"""
