"""Disable Hypothesis deadlines, since loading Arrow's kernels slows down the first call."""

from hypothesis import settings

settings.register_profile("results-only", deadline=None)
settings.load_profile("results-only")
