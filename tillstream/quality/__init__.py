"""Data quality checks for the completeness, consistency and plausibility of feeds and tables."""
