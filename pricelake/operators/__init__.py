"""DataFrame operators over staged and stored market data."""
