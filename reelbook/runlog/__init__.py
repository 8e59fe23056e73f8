"""Analytics on the timing logs written by the report suites.

All logged rows are included, even duplicates and rows with a zero or negative duration. Categories are matched
exactly, and per-category analyses exclude runs without a category.
"""
