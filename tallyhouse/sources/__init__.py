"""Readers and validation for data from the operational system: CSV exports and feeds of parsed rows."""
