"""Decode, flatten, archive and version the invoices sent by the tills."""
