"""Fatality analyses by victim and accident conditions."""
