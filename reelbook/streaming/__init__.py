"""Streaming jobs that incrementally update tables from Parquet files arriving in an inbox directory.

No job uses an event-time watermark, because rows that arrive months late must still be counted. Each job can be stopped
at any point and restarted with the same arguments without losing or duplicating rows.
"""
