"""Reading raw tables and feed deliveries, and writing published tables."""
