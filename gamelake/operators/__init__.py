"""Skew-resistant DataFrame operators with no chess-specific logic."""
