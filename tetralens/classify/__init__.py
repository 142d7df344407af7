"""Tree ensemble training on numeric features, and exact evaluation metrics for any score."""
