"""Tests for the claims library."""
