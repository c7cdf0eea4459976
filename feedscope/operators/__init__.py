"""The analyses, grouped by subject."""
