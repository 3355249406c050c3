"""Models trained on the votes and the film catalogue."""
