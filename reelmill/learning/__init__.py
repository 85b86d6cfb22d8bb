"""Fitting, tuning and applying models: feature preparation, k-means, linear models and trees."""
