"""Reports for troubleshooting crawls and tuning the proxy."""
