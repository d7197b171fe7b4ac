"""Warehouse jobs over a folder of raw sources."""
