"""Per-user anomaly detection on the distribution of file-system commands.

Events are first aggregated into one feature vector per user and period, so downstream row counts
per user are bounded by the number of periods, regardless of event volume.
"""
