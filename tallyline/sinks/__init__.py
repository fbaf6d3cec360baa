"""Idempotent sinks that are safe under task retries and batch replays."""
