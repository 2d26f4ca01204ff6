"""Streaming and incremental jobs over the order-item and click feeds."""
