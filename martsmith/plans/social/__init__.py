"""Social network data lake: user locations, travel history and friend recommendations."""
