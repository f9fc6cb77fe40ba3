"""Prediction and optimization models trained on viewing and revenue history."""
