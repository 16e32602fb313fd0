"""Structured Streaming jobs over landed feed files.

Each job reads a folder of feed files (Parquet, one or more files per
delivered feed file) as a file stream, so files are taken in the order they
land. Progress lives in a checkpoint location: a stopped job restarts where
it stopped. Sinks commit one result per micro-batch id, so a batch that is
replayed after a failure rewrites its own output instead of adding to it.
"""
