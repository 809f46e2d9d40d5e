"""Regression and classification. Rows stay on executors; only bounded aggregates are collected."""
