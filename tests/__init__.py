"""Tests for the wardlight library."""
