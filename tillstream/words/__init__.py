"""Word statistics for text streams: exact counts, daily rankings and estimates with bounded state."""
