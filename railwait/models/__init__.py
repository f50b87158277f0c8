"""Models trained on the prediction history."""
