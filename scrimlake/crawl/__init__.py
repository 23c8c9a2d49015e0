"""Build crawler work lists and report gaps in crawl coverage."""
