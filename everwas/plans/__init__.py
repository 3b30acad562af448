"""Join and window strategies that stay parallel under heavy key skew."""
