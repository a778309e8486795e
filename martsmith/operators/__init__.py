"""Reusable DataFrame operators that keep work distributed even when keys are heavily skewed."""
