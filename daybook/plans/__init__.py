"""Declarative specifications for date ranges, slices, loads, checks and backfill requests."""
