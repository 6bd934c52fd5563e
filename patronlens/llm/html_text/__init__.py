"""Extract visible text from HTML pages, preserving the rendered layout."""
