"""Key columns and sort orders shared by all jobs."""

CACHE_KEY = ("instance", "gid")
SESSION_KEY = ("instance", "session_id")

REQUEST_ORDER = ("ts", "rid")
VERSION_ORDER = ("stored_at", "rid")
RESULT_ORDER = ("response_ts", "result_id")
PAGE_ORDER = ("fetched_at", "page_id")
