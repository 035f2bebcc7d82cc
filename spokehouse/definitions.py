"""Reference implementations of the named queries in plain DuckDB SQL, not designed to scale.

Each package stores these statements in its ``sql`` directory, and the tests check the Spark results against them.
A statement can select from another by its file name, inline one with ``$statement(name)``, and use the
``$macros`` below.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

_NUMBER_PATTERN = r" *[+-]?[0-9]{1,18}(\.[0-9]+)? *"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN
    + "[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))?"
)

# #1 and #2 are placeholders for macro arguments, which must not contain commas or parentheses.
MACROS = {
    "number": f"CASE WHEN regexp_full_match(#1, '{_NUMBER_PATTERN}') THEN trim(#1)::DOUBLE END",
    "decimal": f"CASE WHEN regexp_full_match(#1, '{_NUMBER_PATTERN}') THEN trim(#1)::DECIMAL(38, 18) END",
    "whole": "round($decimal(#1))::BIGINT",
    "date": f"CASE WHEN regexp_full_match(#1, ' *{_DATE_PATTERN} *') AND trim(#1) > '0001' THEN try_cast(trim(#1) AS DATE) END",
    "time": f"""CASE WHEN regexp_full_match(#1, ' *{_TIMESTAMP_PATTERN} *') AND trim(#1) > '0001'
        THEN try_cast(left(trim(#1), 19) AS TIMESTAMP) END""",
    "instant": """to_timestamp(epoch($time(#1)) - 60 * CASE trim(#1)[20] WHEN '' THEN 330 WHEN 'Z' THEN 0
        ELSE 60 * try_cast(trim(#1)[20:22] AS INTEGER) + try_cast(trim(#1)[20] || trim(#1)[24:25] AS INTEGER) END)""",
    "boolean": """CASE WHEN lower(trim(#1, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim(#1, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END""",
    "lat": "try_cast(trim(split_part(#1, ',', 1)) AS DOUBLE)",
    "lon": "try_cast(trim(split_part(#1, ',', 2)) AS DOUBLE)",
    "point": f"""CASE WHEN regexp_full_match(#1, '{_NUMBER_PATTERN},{_NUMBER_PATTERN}') AND abs($lat(#1)) <= 90 AND abs($lon(#1)) <= 180
        THEN struct_pack(lat := $lat(#1), lon := $lon(#1)) END""",
    "km": """(2 * 6371 * asin(sqrt(pow(sin(radians((#2).lat - (#1).lat) / 2), 2)
        + cos(radians((#1).lat)) * cos(radians((#2).lat)) * pow(sin(radians((#2).lon - (#1).lon) / 2), 2))))""",
    "nanos": "(#1::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT",
    "total": "round(sum(#1::VARCHAR::DECIMAL(28, 9)), 2)::DOUBLE",
    "mean": """(sign(sum($nanos(#1)))
        * ((abs(sum($nanos(#1))) + count(#1) * 5000000) // (nullif(count(#1), 0) * 10000000)) / 100)""",
    "percent": "((20000 * (#1)::HUGEINT + (#2)) // (2 * nullif(#2, 0)) / 100)",
    "utc": "make_timestamp(epoch_us(#1))",
    "arrival": "_load_timestamp #1, _metadata_filename #1, _metadata_file_row_number #1",
}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def render_definition_sql(name: str) -> str:
    """Render a self-contained query with its dependencies as CTEs. Expects a view for each data directory table."""
    statements: dict[str, str] = {}

    def add_statement(statement_name: str) -> None:
        sql = _SQL_FILES[statement_name].read_text(encoding="utf-8")
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in _SQL_FILES and table not in statements:
                add_statement(table)
        statements[statement_name] = _expand_macros(sql)

    add_statement(name)
    ctes = ",\n".join(f"{table} AS (\n{sql})" for table, sql in statements.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        if match[1] == "statement":
            return render_definition_sql(match[2])
        arguments = [argument.strip() for argument in match[2].split(",")]
        return _expand_macros(
            re.sub(
                r"#([12])",
                lambda placeholder: arguments[int(placeholder[1]) - 1],
                MACROS[match[1]],
            )
        )

    return re.sub(r"\$(\w+)\(([^()]*)\)", expand_match, sql)
