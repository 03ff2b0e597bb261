"""Building Java regular expressions from profile word lists."""

from __future__ import annotations

import re


def alternation(words) -> str:
    """A Java regex matching any of ``words`` literally, longest first."""
    ordered = sorted(set(words), key=lambda w: (-len(w), w))
    return "(?:" + "|".join(re.escape(w) for w in ordered) + ")"


def sql_string(value: str) -> str:
    """Quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values) -> str:
    return ", ".join(sql_string(v) for v in values)
