"""Chart-ready tables: the aggregated data behind each common chart type."""
