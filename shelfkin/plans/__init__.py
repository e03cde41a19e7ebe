"""Query plan utilities for running at scale: lineage truncation, skew-aware joins and global ordering."""
