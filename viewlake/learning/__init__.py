"""Models trained on the watch history, with their evaluation metrics."""
