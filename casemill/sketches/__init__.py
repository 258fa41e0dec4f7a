"""Estimates across all concepts, using sketches whose size is independent of population size."""
