"""Reusable, skew-resistant DataFrame transformations: no single key can overload a task."""
