"""Tests for the corpus operators. All texts, vectors and chat turns are synthetic."""
