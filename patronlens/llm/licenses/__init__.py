"""Detect license texts, notices and statements in documents."""
