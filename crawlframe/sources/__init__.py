"""Input readers and idempotent table and file writers, so that any job can be rerun."""
