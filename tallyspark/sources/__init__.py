"""Readers of landed tallies, workbooks, map layers, catalogues and past results."""
