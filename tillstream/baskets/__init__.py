"""Market basket analysis and sequential pattern mining."""
