"""Forecasting, prediction and segmentation models trained on validated rows."""
