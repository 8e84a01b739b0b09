"""Regression models for runs: distributed training, storage and scoring."""
