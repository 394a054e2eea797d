"""Event analytics on Spark: ingest, windowed metrics, dashboards, journeys and reliability."""

__version__ = "0.1.0"
