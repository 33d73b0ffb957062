"""Jobs that serve requests: the end-to-end proxy pipeline and restarts of interrupted crawls."""
