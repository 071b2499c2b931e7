"""Reading tables, CSV exports, idempotent landing and written tables."""
