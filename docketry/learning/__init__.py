"""Models that impute values missed by parsing and extraction.

Each job takes a `held_out` condition. Matching rows still get predictions, but their labels are excluded
from training, so they can be used to measure the model's accuracy.
"""
