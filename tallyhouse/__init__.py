"""Tallyhouse transforms raw customer transaction exports into a validated star schema and revenue marts."""
