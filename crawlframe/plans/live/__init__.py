"""Jobs that replay stored tables through the streaming pipelines."""
