"""Pack tokenised documents into fixed-length training sequences."""
