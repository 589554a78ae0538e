"""Operators over the long series table: preparation, calendars, transforms, models."""
