"""Prediction and clustering models trained on the feeds. Each trains only on rows before its cut-off date."""
