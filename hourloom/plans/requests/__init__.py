"""Queued report requests and the member lists they select from."""
