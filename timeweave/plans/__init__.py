"""Whole jobs composed from the operators, and the reports built on them."""
