"""Queries on sensitive data, policies and their alerts."""
