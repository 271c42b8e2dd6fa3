"""Order ingestion, shipping manifests and sales analytics for a multi-marketplace seller."""

__version__ = "0.1.0"
