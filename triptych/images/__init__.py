"""Labelled images: matching lists to files, decoding, and batch inference with a frozen model."""
