"""Queries on cluster and host metrics."""
