"""Operators that prepare document tables for language-model training."""
