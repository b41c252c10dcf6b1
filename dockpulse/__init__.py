"""Bike-share station monitoring on Apache Spark.

Docking station polls are ingested into a data lake, aggregated by batch and streaming jobs, and
served as dashboard tables, operations reports and forecasts.
"""

__version__ = "0.1.0"
