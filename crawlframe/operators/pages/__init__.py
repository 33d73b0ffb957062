"""Scrapers and crawlers that run over stored pages."""
