"""Structured Streaming jobs: micro-batches applied idempotently, progress in checkpoints."""
