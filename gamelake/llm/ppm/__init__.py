"""Score texts with a byte-level prediction by partial matching (PPM) model."""
