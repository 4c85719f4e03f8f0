"""Whole jobs over a landing folder."""
