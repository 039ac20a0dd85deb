"""Readers of the feeds and archive, and the raw tables built from them."""
