"""Collaboration graphs of accounts, repositories and author aliases."""
