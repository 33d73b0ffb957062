"""Row-level helpers: column expressions and the HTML parser that runs on executors."""
