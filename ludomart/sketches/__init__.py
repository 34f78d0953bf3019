"""Approximate aggregations using fixed-size sketches, which merge map-side to minimize shuffle."""
