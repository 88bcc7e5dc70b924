"""Rating prediction models, with utilities for tuning, evaluation and persistence."""
