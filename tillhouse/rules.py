"""Business rules shared by all jobs."""

from datetime import date

# First and last day of the warehouse calendar. Sales dated outside this range are not loaded.
CALENDAR_START = date(2015, 1, 1)
CALENDAR_END = date(2030, 12, 31)
CALENDAR_MONTHS = 12 * (CALENDAR_END.year - CALENDAR_START.year + 1)

# The analysis window starts this many days before the latest fact date, both ends inclusive.
WINDOW_DAYS = 90

# Mean household income thresholds for rich (at or above) and depressed (at or below) regions.
RICH_INCOME = 45000
DEPRESSED_INCOME = 26000

# Half-width of a reported 95% confidence interval, in standard errors.
Z_95 = 1.96

# Longest region or city name that the staging tables accept, in characters.
MAX_NAME_LENGTH = 255
