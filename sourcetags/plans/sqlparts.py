"""DuckDB SQL fragments shared by the SQL statements that restate the plans for tests.

They restate the library's expansion rule in SQL: split on ';', strip Unicode white
space at both ends of each piece, keep one row per distinct piece of each event row.
"""

# The characters Python's str.strip() removes, as an RE2 character class.
SQL_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Strip leading and trailing white space from column x (a SQL expression).
def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g')"


# Event rows numbered so that repeated rows expand separately, then one row per
# distinct stripped piece of each numbered row; `expanded` carries all event columns.
EXPANDED_CTE = f"""
numbered AS (
  SELECT row_number() OVER () AS rid, * FROM incidents WHERE source IS NOT NULL
),
pieces AS (
  SELECT DISTINCT rid, {sql_strip('piece')} AS source_singular
  FROM (SELECT rid, unnest(string_split(source, ';')) AS piece FROM numbered)
),
expanded AS (
  SELECT numbered.* EXCLUDE (rid), pieces.source_singular
  FROM numbered JOIN pieces USING (rid)
)"""

# Long profile over country and sub_event_type, NULL values as their own group.
PROFILE_CTE = EXPANDED_CTE + """,
stacked AS (
  SELECT source_singular, 'country' AS dimension, country AS value FROM expanded
  UNION ALL
  SELECT source_singular, 'sub_event_type', sub_event_type FROM expanded
),
counted AS (
  SELECT dimension, source_singular, value, count(*) AS cnt
  FROM stacked GROUP BY ALL
),
profile AS (
  SELECT dimension, source_singular, value, cnt,
         CAST(sum(cnt) OVER (PARTITION BY source_singular, dimension) AS BIGINT) AS total,
         CAST(cnt AS DOUBLE) / CAST(sum(cnt) OVER (PARTITION BY source_singular, dimension) AS DOUBLE) AS pct
  FROM counted
)"""


def sql_label(x: str) -> str:
    """The clean label of a value: ' ', '-', '/' to '_', '.' and ',' dropped."""
    return f"replace(replace(replace(replace(replace({x}, ' ', '_'), '-', '_'), '/', '_'), '.', ''), ',', '')"


def sql_rule(dim: str, total_min: int, total_max: int, pct_min: float) -> str:
    """Condition on profile rows for one tag rule (inclusive bounds, NULL never tagged)."""
    return (
        f"(dimension = '{dim}' AND value IS NOT NULL AND total BETWEEN {total_min} AND {total_max}"
        f" AND pct >= CAST({pct_min!r} AS DOUBLE))"
    )


DEFAULT_RULES_SQL = sql_rule("country", 3, 250, 0.9) + " OR " + sql_rule("sub_event_type", 5, 83, 0.7)
