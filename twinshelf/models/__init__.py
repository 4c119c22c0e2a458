"""Models fitted on training pairs, and the bundle that stores them."""
