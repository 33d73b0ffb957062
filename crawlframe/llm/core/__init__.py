"""Shared building blocks for corpus operators."""
