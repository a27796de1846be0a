"""Readers of the landed tables and the plain-text log format."""
