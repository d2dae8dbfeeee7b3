"""Structured Streaming: keep per-segment KPIs current while behaviour rows arrive."""
