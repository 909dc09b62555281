"""Hourly demand and safety analytics by zone for taxi trips, complaints and weather, built on Spark."""

__version__ = "0.1.0"
