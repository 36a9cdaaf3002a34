"""Tests for the winback library."""
