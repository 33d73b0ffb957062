"""Joins, windows and graph traversals that stay exact and balanced under data skew."""
