"""Season standings, attendance and ratings from result sheets and calendars."""
