"""Graph analyses of the route network."""
