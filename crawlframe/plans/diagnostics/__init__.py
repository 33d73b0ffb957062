"""Jobs that diagnose blocked or failed crawls."""
