"""Spark pipelines for civil aviation flight records: raw, silver and gold layers and analytics."""
