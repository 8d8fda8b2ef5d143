"""Tests for the corpus operators. All texts, labels and conversations are synthetic."""
