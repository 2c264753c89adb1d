"""Running streams and delivering their results."""
