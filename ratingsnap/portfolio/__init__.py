"""Analyses of the rated portfolio, built on the report and history datasets."""
