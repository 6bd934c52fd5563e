"""Detect and remove benchmark passages in training documents."""
