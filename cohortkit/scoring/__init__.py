"""Model training, batch scoring and prediction reports."""
