"""Tests for the rentmart library."""
