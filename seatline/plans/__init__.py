"""Wiring of landed tables to operators, and the whole-warehouse builds."""
