"""Column expression helpers. None depends on the session time zone or ANSI mode."""
