"""Label derivation, maintenance jobs and views for the key-value attribute table."""
