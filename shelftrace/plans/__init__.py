"""DataFrame transformations for the catalog. All reading and writing is handled by ``jobs``."""
