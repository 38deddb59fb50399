"""Graph analysis of mentions between accounts."""
