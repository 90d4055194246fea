"""Column-level helpers: rounding, decoding, labels and tail probabilities."""
