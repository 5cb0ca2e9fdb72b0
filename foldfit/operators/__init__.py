"""DataFrame transformations for statistics, model fitting and model evaluation."""
