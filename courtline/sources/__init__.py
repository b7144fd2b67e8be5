"""Readers for the raw tables, page extraction and table writers."""
