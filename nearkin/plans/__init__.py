"""Query plan patterns that keep work distributed across the cluster under heavy key skew."""
