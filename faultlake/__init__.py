"""Spark jobs that turn raw sensor logs into failure tables, reports and models."""
