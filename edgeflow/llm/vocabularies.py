"""Resolve tokenizer file paths."""

from __future__ import annotations

import os
from pathlib import Path


def resolve_tokenizer_path(path: str | os.PathLike) -> Path:
    """Resolve a relative path against TOKENIZER_DIR, if set. Absolute paths are returned unchanged."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path)
