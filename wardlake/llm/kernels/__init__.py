"""Array kernels that process one bounded batch of rows at a time inside Spark tasks."""
