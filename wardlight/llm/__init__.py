"""Text corpus preparation for language model training.

This package depends on the library's shared utilities, but no other package imports it.
"""
