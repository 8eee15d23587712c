"""DataFrame transformations. A single query plan covers all stores and months."""
