"""Score documents with an n-gram model trained on the same corpus and smoothed by deleted interpolation."""
