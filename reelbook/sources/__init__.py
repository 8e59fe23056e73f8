"""I/O for datasets, the warehouse, CSV exports, published results and scratch space."""
