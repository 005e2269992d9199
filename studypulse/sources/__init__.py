"""Readers for the warehouse and the hand-edited control sheet, with declared schemas."""
