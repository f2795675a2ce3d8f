"""Readers: stored tables, the raw feed (batch or stream), CSV exports, the archive and metric tables."""
