"""The credit study: profiling borrower records and predicting serious delinquency."""

KEY = "person_id"
LABEL = "serious_dlqin2yrs"
