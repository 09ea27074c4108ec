"""Silver layer: typed events, partitioned by UTC event date."""
