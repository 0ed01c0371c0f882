"""Models trained on trade and order book data."""
