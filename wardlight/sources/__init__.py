"""Readers and writers for input tables, log files, messages, databases and job-managed tables."""
