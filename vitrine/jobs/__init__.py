"""Runnable jobs: each takes a Spark session and the folder of source tables.

Each job reads the landed tables it needs, builds the current customer and
order rows the way ingestion does, and returns the result as a DataFrame
without collecting it.
"""
