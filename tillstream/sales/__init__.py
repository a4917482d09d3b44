"""Batch sales reports over the archive, streaming sales metrics and forecasts."""
