"""Spark SQL interface to the extractors."""
