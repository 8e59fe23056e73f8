"""Data quality checks that emulate database constraints, and completeness profiles of the catalogue."""
