"""The warehouse models: staging, intermediate, dimensions, facts and the funnel mart."""
