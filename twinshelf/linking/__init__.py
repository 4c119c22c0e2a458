"""Record linkage across full catalogs without an all-pairs comparison."""
