"""What the corpus operators share: ragged arrays, word splitting and the way array kernels run in tasks."""
