"""Reusable DataFrame transformations that work with any feature list and label set."""
