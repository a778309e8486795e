"""Dimension and fact tables normalised from a flat shipping log, and the data marts built on them."""
