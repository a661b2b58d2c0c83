"""Plans: the lazily derived star, materialised builds, published views and jobs."""
