"""DataFrame transformations that make up the trend detection pipeline."""
