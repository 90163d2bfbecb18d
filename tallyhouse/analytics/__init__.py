"""Reports and models that build on the cleaned transactions and the star schema."""
