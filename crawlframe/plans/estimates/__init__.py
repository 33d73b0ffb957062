"""Estimation and prediction jobs."""
