"""Tests for the training-data operators. All texts, URLs and archives they build are synthetic."""
