"""Query plan building blocks that keep tasks balanced under heavy key skew."""
