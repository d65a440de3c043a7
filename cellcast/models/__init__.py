"""Training, validating and applying demand models with MLlib."""
