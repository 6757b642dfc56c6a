"""Transform the trusted layer into the star schema used by dashboards and reports."""
