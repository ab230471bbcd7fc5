"""Risk models: portable representation, training with Spark ML, and hyperparameter search."""
