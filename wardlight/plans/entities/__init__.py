"""Queries that search, aggregate and maintain the job-run entities."""
