"""Analytics on the purchase behaviour of loyalty members."""
