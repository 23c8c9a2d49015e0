"""Rating, prediction and recommendation models trained on the staging tables."""
