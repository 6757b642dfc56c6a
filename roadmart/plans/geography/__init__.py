"""Geospatial analysis of accidents by highway kilometre and by coordinates."""
