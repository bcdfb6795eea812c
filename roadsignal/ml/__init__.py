"""Spark ML stages and pipelines for classifying reports as real or false."""
