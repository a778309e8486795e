"""Restaurant advertising campaigns: subscriber notifications and order attribution."""
