"""The incident study: reports by type and location, trends over time and local demographics."""

STUDY_YEARS = (2017, 2018)
