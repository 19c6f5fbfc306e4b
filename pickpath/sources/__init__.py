"""Readers for report exports: list reports, cell grids, block reports and workbooks."""
