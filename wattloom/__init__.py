"""Wattloom: activity profiles and synthetic load series for electricity meters, on Spark."""

__version__ = "0.1.0"
