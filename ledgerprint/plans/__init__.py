"""Whole jobs and table-level queries over a folder of statement tables."""
