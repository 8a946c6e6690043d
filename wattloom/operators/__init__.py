"""Generic distributed operators with no meter-specific logic."""
