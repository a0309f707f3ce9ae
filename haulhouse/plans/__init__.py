"""Logical plans shared by most jobs: extract, transform and facts."""
