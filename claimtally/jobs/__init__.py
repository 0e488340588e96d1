"""Batch jobs. Each takes an input folder, a state folder and a run timestamp, and returns its stored output."""
