"""Data sources: tables, file feeds, inboxes and broker topics, and their record parsers."""
