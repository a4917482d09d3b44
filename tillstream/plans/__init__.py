"""The named queries, their SQL statements and summaries of their physical plans."""
