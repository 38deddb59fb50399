"""Dates and sizes for the season being analyzed, used as job defaults."""

from datetime import date

# Season date range (end exclusive).
SEASON_START = date(2018, 10, 13)
SEASON_END = date(2019, 4, 13)

# Earliest timeline dates to crawl for accounts found by search and for listed accounts.
OFFICIAL_CUTOFF = date(2019, 2, 1)
LISTED_CUTOFF = date(2019, 1, 1)

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2019, 3, 1)

# Scrapes on or after this date are applied to the daily rollup as a refresh.
REFRESH_START = date(2019, 4, 1)

# The number of away games that the published season table assumes for every team.
NOMINAL_AWAY_GAMES = 42

# Posts per timeline page.
PAGE_SIZE = 20

# Number of scheduled games the first viewership crawl covered before it stopped.
RESUME_OFFSET = 800
