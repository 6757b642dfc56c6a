"""The data-quality audit: completeness, consistency, accuracy and timeliness of the raw data."""
