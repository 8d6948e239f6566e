"""Customer profiles, receiver profiles and model input features."""
