"""The boosted-tree classifier: training, tuning, persistence, scoring and explainability."""
