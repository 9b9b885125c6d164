"""Prediction and imputation models, trained and applied on Spark. They expect normalized requests."""
