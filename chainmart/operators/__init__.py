"""Skew-resistant DataFrame operators that stay parallel even when one key holds a large share of the rows."""
