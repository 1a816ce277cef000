"""DataFrame operators grouped by concern.

* ``stats``   - usage counters (overall, per app, folded, subsets, daily)
* ``feeds``   - newest-first feeds, pages, lookups and navigation
* ``roster``  - app cards, rankings, display and short names
* ``enrich``  - payload-derived columns and report lines
* ``ingest``  - validation and normalisation of the three raw feeds
* ``repair``  - bulk history repairs and their previews and audits
* ``migrate`` - legacy log decoding, loading and the legacy sensor queries
* ``layout``  - schema evolution, clustered layout and SQL views
* ``quality`` - data-quality checks
* ``ordinal`` - distributed ordering helpers shared by the others
"""
