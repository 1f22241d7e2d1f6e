"""Composed plans: the four reports, further analyses and mining."""
