"""Queries that parse, route and tag log lines."""
