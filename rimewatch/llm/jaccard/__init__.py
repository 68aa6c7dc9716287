"""Exact similarity self-join of documents using the Jaccard distance metric.

``seeding`` assigns documents to initial regions, ``regions`` splits oversized ones around pivots,
``space`` has the per-task metric space operations, and ``join`` groups matched pairs into clusters.
"""
