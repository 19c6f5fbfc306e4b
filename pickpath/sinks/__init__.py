"""Writers: dated snapshots, tab-separated exports and the run log."""

__all__ = []
