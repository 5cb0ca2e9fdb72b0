"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from collections.abc import Sequence

from foldfit.columns import FEATURES

DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

IS_USABLE = " AND ".join(["shares > 0", *(f"isfinite({name})" for name in FEATURES)])
USABLE_ARTICLES = f"(SELECT * FROM articles WHERE {IS_USABLE})"

LATEST_READINGS = """(
    SELECT * FROM share_readings WHERE shares > 0
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY read_at DESC, reading_id DESC) = 1
)"""

SUMMARY_AGGREGATES = """
    count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
"""


def trains(seed: str | int) -> str:
    return f"(('0x' || substr(md5(url || ':' || {seed}), 1, 8))::BIGINT % 100 < 70)"


def unpivot(table: str, columns: Sequence[str], keep: str = "NULL") -> str:
    """Return SQL that unpivots to ``column_name``, ``position``, ``raw`` and ``value`` (if finite)."""
    value_exprs = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""(
        SELECT *, CASE WHEN isfinite(raw) THEN raw END AS value FROM (
            SELECT {keep}, unnest({list(columns)}) AS column_name,
                unnest(range({len(columns)})) AS position, unnest([{value_exprs}]) AS raw
            FROM {table}
        )
    )"""


def split_lines(table: str) -> str:
    """Return SQL that splits each CSV line into ``fields``, unquoted but not trimmed."""
    quoted_pattern = '( *)"((?:[^"]|"")*)"( *)'
    return rf"""(
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '({quoted_pattern}|[^,]*),', 1),
            lambda f: CASE WHEN regexp_full_match(f, '{quoted_pattern}')
                THEN replace(regexp_replace(f, '^{quoted_pattern}$', '\1\2\3'), '""', '"') ELSE f END
        ) AS fields
        FROM {table}
    )"""


def parsed_lines(table: str) -> str:
    """Return SQL that parses each CSV line into ``url``, finite ``numbers`` and a ``status``."""
    return f"""(
        SELECT *, CASE
            WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN url = 'url' THEN 'header'
            WHEN len(fields) <> 61 THEN 'field_count'
            WHEN url = '' THEN 'no_url'
            WHEN list_contains(fields, '') THEN 'missing_value'
            WHEN list_count(numbers) < 60 THEN 'bad_number'
            ELSE 'loaded' END AS status
        FROM (
            SELECT *, fields[1] AS url, list_transform(fields[2:], lambda f: CASE
                WHEN regexp_full_match(f, '{DECIMAL}') AND isfinite(try_cast(f AS DOUBLE))
                THEN try_cast(f AS DOUBLE) END) AS numbers
            FROM (
                SELECT file_id, line, list_transform(fields, lambda f: trim(f, ' ')) AS fields
                FROM {split_lines(table)}
            )
        )
    )"""
