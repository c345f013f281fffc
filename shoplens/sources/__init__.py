"""Readers and writers of the raw inputs and of the stored event tables."""
