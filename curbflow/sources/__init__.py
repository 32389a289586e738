"""Readers with declared schemas for the ticket export, the message feed and scenario requests, plus sinks."""
