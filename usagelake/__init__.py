"""Spark-native analytics for application-usage events.

The package validates and normalises raw JSON usage events (batch and
streaming), computes per-application and overall counters, recent-activity
feeds and rankings, enriches events from their payloads and an application
roster, repairs wrong names and timestamps in bulk, and migrates a legacy
three-table event log without duplicates.

Layout:

* ``functions`` - column expressions (JSON paths, timestamp dialects, text).
* ``sources``   - table readers, snapshot writers, JDBC and layout helpers.
* ``operators`` - DataFrame-to-DataFrame operators grouped by concern.
* ``plans``     - end-to-end jobs that read a table folder and return a result.
* ``streaming`` - Structured Streaming jobs built from the same operators.
"""

from usagelake.session import configure

__all__ = ["configure"]
