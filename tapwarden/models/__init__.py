"""Classifiers, feature scaling and forest-based feature ranking."""
