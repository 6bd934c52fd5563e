"""Weakly supervised toxicity detection: noisy labelling functions, a label model, then a linear classifier."""
