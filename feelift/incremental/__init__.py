"""Incremental updates that keep stored tables current without a full rebuild."""
