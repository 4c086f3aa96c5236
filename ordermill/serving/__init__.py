"""Serving layer: lookups, rankings, dashboard tiles and question answering."""
