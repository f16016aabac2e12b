"""Structured Streaming jobs: till files as they land, extract rows as they arrive."""
