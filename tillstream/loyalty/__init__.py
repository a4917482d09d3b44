"""Loyalty points, notifications, balances and the card registry."""
