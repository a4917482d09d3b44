"""Micro-batch sinks: append-only folders and incrementally updated tables."""
