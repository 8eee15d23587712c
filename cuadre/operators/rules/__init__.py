"""Accounting rules for Mexican sales exports. Each download is processed independently, and missing amounts stay null."""
