"""Model training, evaluation, tuning and stacking on preprocessed data."""
