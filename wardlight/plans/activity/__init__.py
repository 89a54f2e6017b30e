"""Queries on user activity volume and event sequences."""
