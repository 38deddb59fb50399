"""Post engagement analyses: by day, around games, across leagues and over time."""
