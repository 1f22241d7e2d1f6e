"""Reference SQL fragments (DuckDB dialect) that restate the jobs' results.

The jobs themselves run on Spark; these statements are an independent
restatement used by the tests, run by DuckDB over the same tables registered
as views under their table names.

DuckDB's regex engine (RE2) differs from Java's in two classes, so the line
pattern is restated with them spelled out: `.` becomes "anything but a line
terminator" (LF, CR, U+0085, U+2028, U+2029) and `\\s` becomes the six ASCII
white-space characters of Java (space, tab, LF, VT, FF, CR).
"""

from __future__ import annotations

_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_WS = r"[\t\n\x0B\f\r ]"

# The default line pattern in RE2 syntax, anchored at both ends.
LINE_PATTERN_RE2 = (
    r"\A(\d{2}:\d{2}:\d{2}\.\d{3})" + _WS + r"(\[" + _DOT + r"+\])" + _WS + r"(ERROR|WARN|DEBUG|INFO)"
    + _WS + r"+(" + _DOT + r"*)" + _WS + "-" + _WS + "(" + _DOT + r"+)\z"
)

# The dated line pattern in RE2 syntax, anchored at both ends.
DATED_LINE_PATTERN_RE2 = (
    r"\A(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3})" + _WS + r"(\[" + _DOT + r"+\])" + _WS
    + r"(ERROR|WARN|DEBUG|INFO)" + _WS + r"+(" + _DOT + r"*)" + _WS + "-" + _WS + "(" + _DOT + r"+)\z"
)

SEARCH_PATTERN_RE2 = r"([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"


def records_cte(
    pattern: str = LINE_PATTERN_RE2,
    source: str = "log_lines",
    keep: str = "file_id, byte_offset, line, received_at",
    name: str = "records",
) -> str:
    """CTE `name`: well-formed rows of `source` (columns `keep`) with their five captures."""
    caps = ",\n    ".join(
        f"regexp_extract(line, '{pattern}', {i}) AS {field}"
        for i, field in enumerate(("ts_text", "thread", "level", "logger", "message"), start=1)
    )
    return f"""{name} AS (
  SELECT {keep},
    {caps}
  FROM {source}
  WHERE line IS NOT NULL AND regexp_full_match(line, '{pattern}')
)"""


def clock_sql(expr: str) -> str:
    """`HH:MM:SS` text of a second-of-day SQL expression."""
    return (
        f"lpad(CAST(({expr}) // 3600 AS VARCHAR), 2, '0') || ':' || "
        f"lpad(CAST((({expr}) % 3600) // 60 AS VARCHAR), 2, '0') || ':' || "
        f"lpad(CAST(({expr}) % 60 AS VARCHAR), 2, '0')"
    )


def seconds_sql(ts: str = "ts_text") -> str:
    """Rolled-over seconds of a `HH:mm:ss.SSS` capture."""
    return (
        f"(CAST(substr({ts}, 1, 2) AS BIGINT) * 3600 + CAST(substr({ts}, 4, 2) AS BIGINT) * 60 "
        f"+ CAST(substr({ts}, 7, 2) AS BIGINT))"
    )


def label_sql(seconds: str, width: int) -> str:
    """Inclusive, day-folded interval label of a seconds SQL expression."""
    start = f"(({seconds}) - (({seconds}) % {width}))"
    return f"({clock_sql(f'{start} % 86400')} || ' - ' || {clock_sql(f'({start} + {width - 1}) % 86400')})"


def interval_sql(width: int, ts: str = "ts_text") -> str:
    return label_sql(seconds_sql(ts), width)


def valid_clock_sql(ts: str = "ts_text") -> str:
    return (
        f"(CAST(substr({ts}, 1, 2) AS INT) < 24 AND CAST(substr({ts}, 4, 2) AS INT) < 60 "
        f"AND CAST(substr({ts}, 7, 2) AS INT) < 60)"
    )


def clock_interval_sql(ts: str = "ts_text") -> str:
    """The capture's time of day as a DuckDB INTERVAL, milliseconds included."""
    return (
        f"(to_milliseconds(CAST(substr({ts}, 1, 2) AS BIGINT) * 3600000 + CAST(substr({ts}, 4, 2) AS BIGINT) * 60000 "
        f"+ CAST(substr({ts}, 7, 2) AS BIGINT) * 1000 + CAST(substr({ts}, 10, 3) AS BIGINT)))"
    )
