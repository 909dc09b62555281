"""Readers and writers for feeds, raw files, CSV and warehouse tables."""
