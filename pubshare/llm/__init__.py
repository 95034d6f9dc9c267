"""Preparation of training text: cleaning, de-duplication, scanning, scoring, packing."""
