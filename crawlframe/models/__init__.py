"""Models trained on historical traffic and stored pages."""
