"""Prediction and clustering models. Predictive models are trained on a period before the one they score."""
