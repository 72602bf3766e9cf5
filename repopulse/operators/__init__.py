"""DataFrame -> DataFrame operators: enrichment, ingest, joins, metrics and merges."""
