"""Learned reports: next-day purchase scores and product recommendations (Spark MLlib)."""
