"""Readers for stored tables and landed files, plus fetch and landing of payloads."""
