"""Directory listing, directory search and search log analysis."""
