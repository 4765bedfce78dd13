"""Machine learning models trained on the follower graph."""
