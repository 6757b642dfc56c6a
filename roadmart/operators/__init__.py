"""Shared DataFrame operators. Each handles data skew, where one key or location has a large share of the rows."""
