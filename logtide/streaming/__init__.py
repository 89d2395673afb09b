"""Streaming forms of the operators: watermarked windows, live totals, keyed state, a runner."""
