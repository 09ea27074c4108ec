"""Gold layer: the star schema used by dashboards and the reports built on it."""
