"""DataFrame operators: ingest (decode, flatten, rank), windows, joins, analytics."""
