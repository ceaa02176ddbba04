"""Storage for job tables, published files and intermediate results."""
