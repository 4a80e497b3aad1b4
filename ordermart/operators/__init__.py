"""DataFrame-to-DataFrame operators of the warehouse and the dashboard."""
