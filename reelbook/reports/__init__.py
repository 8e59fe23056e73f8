"""Catalogue reports: functions that take ``movies`` (and ``attributes``) and return a DataFrame.

Conventions shared by all reports:

* Each ``movies`` row counts separately, even if its ``movie_id`` is null or duplicated. Null ids match no attribute.
* Stored labels are used as is. A movie with several rows for one attribute key is counted once per row.
* Nulls sort first in descending order and last in ascending order. Ties are broken by id or name.
* Means ignore nulls. Rounded metrics are computed exactly and rounded only once; see ``functions.exact``.
"""
