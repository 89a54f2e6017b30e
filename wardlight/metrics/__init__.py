"""Cluster metrics: collection from polled payloads, time series, rollups and health rules."""
