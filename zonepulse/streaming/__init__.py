"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Trips and complaints can arrive months late and timestamps can be off by years, so no job uses a watermark.
State bounded by zones and hours is kept in Spark's state store. State that grows with the row count,
such as previously seen keys, is kept in tables from which each micro-batch reads only the affected months.

Each job returns its running query. It processes the available files and stops, or keeps running
if given an ``interval``. When restarted on the same warehouse, it resumes from its checkpoint.
"""
