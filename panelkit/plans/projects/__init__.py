"""Funding study: predict which classroom projects will take more than 60 days to be funded."""

KEY = "projectid"
TARGET = "target"
