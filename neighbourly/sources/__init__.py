"""Readers for the rating feed, survey spreadsheets and purchase tables."""
