"""Tests for the corpus operators. All texts, pages and archives used here are synthetic."""
