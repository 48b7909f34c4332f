"""Tests for the operators that prepare text as training data."""
