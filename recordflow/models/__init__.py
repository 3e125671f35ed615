"""Models trained on the listing history. Each is saved with its evaluation metrics."""
