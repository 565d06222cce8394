"""Window features, trends and clusters."""
