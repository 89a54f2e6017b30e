"""Parse raw log lines into typed events.

The parsers are stateless column expressions, so they work in both batch and streaming queries. They
do not drop redelivered lines; downstream tables and queries deduplicate them.
"""
