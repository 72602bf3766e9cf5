"""Readers and writers: stored tables, landed API pages and the flat text layout."""
