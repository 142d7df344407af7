"""Difference-in-differences on hotel spending, and regression discontinuity on taxi tips."""
