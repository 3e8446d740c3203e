"""Row-by-row reference implementations of the HTML and CSV queries, using stdlib parsers."""
