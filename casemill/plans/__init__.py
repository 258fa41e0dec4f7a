"""Job execution helpers: checkpointing, size-checked broadcasts, ID assignment and concurrency."""
