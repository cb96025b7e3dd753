"""Parse, route, score and explain forecast requests in bulk."""
