"""rollbook: school records for many schools at once, as Spark jobs.

The package turns the JSON documents that school devices push into typed
tables, merges batch and streaming changes into those tables, reports on
fees, attendance, marks, libraries and lesson planning, and runs the
subscription, retention, onboarding and integrity jobs of a multi-school
platform.  Every operator takes and returns DataFrames; nothing is collected
to the driver.

Layout:

- ``sources``   reading tables, snapshot stores, teacher stores and backups
- ``functions`` column helpers (JavaScript-style defaults, dates, bands, trigrams)
- ``operators`` normalisation, export, reports, lookups, merges, lifecycle, integrity
- ``plans``     whole jobs that read a folder of tables and return a result
- ``streaming`` the same merges run continuously with checkpoints
"""

from rollbook.settings import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
