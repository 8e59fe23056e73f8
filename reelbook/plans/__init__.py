"""Multi-step warehouse jobs: the report book, benchmark suites, SQL scripts and the end-to-end pipeline."""
