"""Prediction and segmentation. Predictive models are trained on data before a cutoff date and evaluated after it."""
