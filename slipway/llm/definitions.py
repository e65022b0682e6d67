"""Reference DuckDB SQL implementations of selected queries, used to validate results on small datasets."""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"

EMBEDDING_DEDUP_SQL = (_SQL_DIR / "embedding_dedup.sql").read_text(encoding="utf-8")
EXACT_DEDUP_SQL = (_SQL_DIR / "exact_dedup.sql").read_text(encoding="utf-8")
LINE_DEDUP_SQL = (_SQL_DIR / "line_dedup.sql").read_text(encoding="utf-8")
MINHASH_DEDUP_SQL = (_SQL_DIR / "minhash_dedup.sql").read_text(encoding="utf-8")
