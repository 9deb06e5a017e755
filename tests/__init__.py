"""Tests for aerostrata."""
