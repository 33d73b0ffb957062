"""Write, search, paginate and decode the request log."""
