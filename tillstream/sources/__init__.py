"""Data sources: folders, catalog entries, topics, sockets and captured feeds."""
