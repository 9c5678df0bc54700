"""Remove repeated passages using a sparse suffix array built by prefix doubling."""
