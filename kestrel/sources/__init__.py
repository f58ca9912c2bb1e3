"""Readers that turn raw tables into typed rows, setting malformed input aside."""
