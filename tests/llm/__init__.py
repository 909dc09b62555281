"""Tests for the corpus operators. All texts, pages, addresses, numbers and insults are synthetic."""
