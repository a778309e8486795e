"""Load a shop's daily sales files into a star schema and a weekly retention mart."""
