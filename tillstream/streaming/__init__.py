"""Utilities to start, fan out, monitor and stop streaming queries."""
