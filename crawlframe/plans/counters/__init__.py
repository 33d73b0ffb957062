"""Traffic counter and volume reporting jobs."""
