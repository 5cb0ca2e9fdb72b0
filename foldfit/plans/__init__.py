"""Experiment definitions: train/test splits, feature preprocessing and run configurations."""
