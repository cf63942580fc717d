"""Batch jobs. Each takes its inputs and an output location, and publishes a bundle there."""
