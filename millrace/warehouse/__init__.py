"""Versioned, catalog and bucketed tables, with their change feeds and summaries."""
