"""Load models, activity profiles and forecasts built from meter readings."""
