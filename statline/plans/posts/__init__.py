"""Parse, load, merge and export posts."""
