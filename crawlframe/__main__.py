"""Entry point for `python -m crawlframe` and `spark-submit crawlframe/__main__.py`."""

from crawlframe.cli import main

if __name__ == "__main__":
    main()
