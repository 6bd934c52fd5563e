"""Find and remove exact and near-duplicate documents."""
