"""Dashboard metrics, filterable by year, region and state."""
