"""Streams and incremental refreshes over late-arriving data."""
