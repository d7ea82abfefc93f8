"""Supervised models trained on curator reviews and unsupervised models fitted to match candidates."""
