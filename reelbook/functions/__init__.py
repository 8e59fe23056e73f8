"""Column-level expressions for the catalogue: label bucketing, list fields, cell parsing and exact arithmetic.

These functions take and return Spark SQL expression strings, so a whole expression reaches the JVM in one call.
``Column`` operators make about a dozen calls per expression node, which is slow across 44 columns.
"""
