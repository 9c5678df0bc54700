"""Exact Jaccard similarity join on document word shingles, using R-trees of count vectors."""
