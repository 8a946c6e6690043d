"""Generate synthetic series and evaluate their realism."""
