"""Accident trends by month, hour of the week and holiday."""
