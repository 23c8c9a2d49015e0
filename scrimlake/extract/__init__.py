"""Extract structured rows from stored HTML pages."""
