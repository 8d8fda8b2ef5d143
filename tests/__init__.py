"""Tests for the hingeline library."""
