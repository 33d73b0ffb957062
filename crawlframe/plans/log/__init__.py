"""Jobs that write, search and maintain the request log."""
