"""Keeping the fact and the summary current as raw sales lines arrive."""
