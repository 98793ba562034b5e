"""Logical plans of the warehouse: staging, priced lines, marts, calendar."""
