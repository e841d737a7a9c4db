"""Distributed model training, scoring and persistence."""
