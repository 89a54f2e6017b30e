"""Queries on pages saved from the job manager."""
