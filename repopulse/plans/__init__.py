"""Batch sync jobs that combine the operators into full and incremental loads."""
