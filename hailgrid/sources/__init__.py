"""Readers for topics, CSV exports and text files, and parsers that produce typed events."""
