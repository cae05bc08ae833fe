"""Spark MLlib models for domain names and clients."""
