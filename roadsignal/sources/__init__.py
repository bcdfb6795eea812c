"""Readers and writers for report tables, raw exports, gazetteers and models."""
