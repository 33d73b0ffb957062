"""Jobs that validate, fingerprint and filter requests."""
