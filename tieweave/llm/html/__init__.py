"""Main text extraction from web pages: HTML parsing, node features, gradient-boosted trees, and DOM tree decoding."""
