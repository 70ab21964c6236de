"""NumPy kernels that run inside Spark tasks on batches of bounded size."""
