"""Prediction and scoring models. All fitting and scoring runs on Spark."""
