"""Dispatch recommendations: backhauls, load consolidation, transfers and routes."""
