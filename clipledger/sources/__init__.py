"""Readers and writers. All writes are atomic and preserve existing data."""
