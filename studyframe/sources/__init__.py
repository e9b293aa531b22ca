"""Readers for stored tables, landed responses, the live service and dictionary uploads."""
