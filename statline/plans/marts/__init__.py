"""Data marts combining game results, attendance, engagement, viewership and valuations."""
