"""Shared query patterns: bounded merges, tiling, skew handling and size-checked broadcasts."""
