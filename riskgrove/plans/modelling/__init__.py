"""Training, saving and retraining models."""
