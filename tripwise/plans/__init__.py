"""Multi-step plans: loading landing files into the raw table and refreshing the models."""
