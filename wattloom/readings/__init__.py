"""Deduplication, correction, validation and aggregation of measured meter readings."""
