"""Data-parallel training of image classifiers."""
