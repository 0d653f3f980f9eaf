"""Intermediate tables of the training-data operators."""

from lexiscope.storage import remove_stored, stored

__all__ = ["remove_stored", "stored"]
