"""Data splitting, training, tuning and scoring for exceedance classifiers."""
