"""Training, persistence, scoring and explainability for the boosted-tree classifier."""
