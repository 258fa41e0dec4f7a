"""NumPy code that runs inside tasks, on one partition or on one summary of bounded size."""
