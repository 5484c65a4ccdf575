"""DataFrame operators: each module turns evidence tables into per-repository metrics."""
