"""Movie ingestion into the warehouse, from CSV exports and incremental deliveries of cleaned rows."""
