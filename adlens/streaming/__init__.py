"""Continuously maintained marts over append streams of the raw feeds."""
