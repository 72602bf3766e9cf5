"""Structured Streaming version of the incremental sync."""
