"""Models for each warehouse layer, defined as DataFrame transformations."""
