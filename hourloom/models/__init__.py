"""Lightweight models for time entries. Training and prediction run as Spark jobs, and models are represented as tables."""
