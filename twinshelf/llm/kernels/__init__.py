"""NumPy and Arrow kernels that process bounded-size batches, shards and tiles within a Spark task."""
