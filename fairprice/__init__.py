"""Marketplace pricing on Spark: exchange rates, listing ingestion, item
features, robust per-segment price models and undervalued-listing detection."""
