"""Recommendation: rating cells and biases, truncated SVD, item neighbours,
cold-start popularity lists and held-out evaluation."""
