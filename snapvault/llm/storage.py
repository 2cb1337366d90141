"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from snapvault.session import stored

__all__ = ["stored"]
