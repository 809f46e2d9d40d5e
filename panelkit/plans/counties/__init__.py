"""County-level study of polling location openings, closures and demographics."""

ELECTIONS = (2008, 2012, 2016)

# Start and end election years, keyed by the period label used in column names and results.
PERIODS = {"08_12": (2008, 2012), "12_16": (2012, 2016), "08_16": (2008, 2016)}
CONSECUTIVE_PERIODS = ("08_12", "12_16")
