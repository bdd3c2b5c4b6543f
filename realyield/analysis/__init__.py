"""Analytical queries over the stored wallet, dollar, deposit and inflation tables."""
