"""Column-name normalisation (a rename only; no value changes)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def snake_case(name: str) -> str:
    """Lower snake case: split camel case, non-alphanumeric runs become ``_``."""
    s = re.sub(r"([a-z])([A-Z])", r"\1_\2", name)
    s = re.sub(r"[^A-Za-z0-9]+", "_", s)
    return s.lower().strip("_")


def unique_snake_names(names: list[str]) -> list[str]:
    """Snake-case names; a repeat gets ``_2``, ``_3`` in column order."""
    out: list[str] = []
    seen: dict[str, int] = {}
    for name in names:
        base = snake_case(name) or "column"
        n = seen.get(base, 0) + 1
        seen[base] = n
        candidate = base if n == 1 else f"{base}_{n}"
        while candidate in out:
            n += 1
            seen[base] = n
            candidate = f"{base}_{n}"
        out.append(candidate)
    return out


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to unique lower snake case."""
    return df.toDF(*unique_snake_names(df.columns))
