"""Queries that train and apply user profiles."""
