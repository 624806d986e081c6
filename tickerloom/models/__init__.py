"""Training, validation and inference for the forecast models."""
