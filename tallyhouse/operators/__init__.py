"""Generic DataFrame operators with no transaction-specific logic."""
