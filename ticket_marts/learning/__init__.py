"""Predictive models for SLA breaches, resolution times, ratings, routing and ticket volume."""
