"""Parsers for saved job manager pages: listings, details, counters, configurations and Hive SQL."""
