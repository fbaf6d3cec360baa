"""Readers for stored tables, message topics, change feeds and databases."""
