"""Spark pipelines that build KPIs and a rent model from raw listing, neighbourhood income and building age data."""
