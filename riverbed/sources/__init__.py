"""Readers that turn raw inputs into typed DataFrames."""

__all__ = []
