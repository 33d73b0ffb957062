"""Jobs that scrape and crawl stored pages."""
