"""End-to-end jobs: each reads a folder of Parquet tables and returns a result.

Every job takes ``(spark, root)`` plus keyword parameters whose defaults are
the dashboard's standard settings (reporting time, display zone, list
lengths). ``root`` holds one ``<table>.parquet`` per table.
"""
