"""Batch and streaming analytics for ride-hailing events on Apache Spark."""
