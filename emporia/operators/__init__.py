"""Relational operators over the marts: KPIs, measures, profiles, checks, models."""
