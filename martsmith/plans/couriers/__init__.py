"""Courier and delivery pipelines, from the courier service's paginated responses to monthly pay."""
