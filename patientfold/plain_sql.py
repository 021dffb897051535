"""Reference implementations of the jobs, as plain DuckDB SQL over the same tables.

The statements live in the `sql` folders next to the jobs. They implement the business rules literally
and are not optimized for scale, which makes them an independent check of the Spark code.

A statement may start with "-- uses: a, b" to select from other statements by name, may inline a whole
statement with $statement(name), and may call the `_SQL_MACROS` as $macro(column).
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}

_WHITE_SPACE = r"\t-\r\x{85}\p{Z}"
_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"

# In each macro, @ is the placeholder for the column.
_SQL_MACROS = {
    "trimmed": "nullif(trim(@, ' '), '')",
    "words": f"regexp_extract_all(@, '[^{_WHITE_SPACE}]+')",
    "titled": f"""nullif(array_to_string(list_transform(
        regexp_extract_all(regexp_replace(@, '^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+$', '', 'g'),
                           '[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), ''), '')""",
    "match_key": r"nullif(regexp_replace(upper(strip_accents(@)), '\PL', '', 'g'), '')",
    "date": r"""CAST(CASE
        WHEN contains(@, '0000') THEN NULL
        WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d') THEN try_strptime(@, '%Y-%m-%d')
        WHEN regexp_full_match(@, '\d{4}/\d\d/\d\d') THEN try_strptime(@, '%Y/%m/%d')
        WHEN regexp_full_match(@, '\d\d/\d\d/\d{4}') THEN try_strptime(@, '%d/%m/%Y')
        WHEN regexp_full_match(@, '\d\d-\d\d-\d{4}') THEN try_strptime(@, '%d-%m-%Y') END AS DATE)""",
    "gender": """CASE WHEN lower(trim(@, ' ')) IN ('m', '1', 'homme', 'male', 'h') THEN 'male'
        WHEN lower(trim(@, ' ')) IN ('f', '2', 'femme', 'female') THEN 'female' END""",
    "status": "CASE upper(strip_accents(trim(@, ' '))) WHEN 'ACTIF' THEN 'ACTIF' WHEN 'DEPRECIE' THEN 'DEPRECIE' END",
    "answer": """CASE WHEN lower(strip_accents(trim(@, ' '))) IN ('o', 'oui', 'true', '1', 'oppose') THEN true
        WHEN lower(strip_accents(trim(@, ' '))) IN ('n', 'non', 'false', '0') THEN false END""",
}
_SQL_MACROS["unreadable"] = (
    f"({_SQL_MACROS['trimmed']} IS NOT NULL AND {_SQL_MACROS['date']} IS NULL)"
)


def has_statement(name: str) -> bool:
    """Return whether a SQL statement exists for `name`."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained statement that computes `name` from views named after the tables."""
    ctes = ",\n".join(
        f"{dependency} AS MATERIALIZED (\n{_render_sql_file(dependency)})"
        for dependency in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_render_sql_file(name)})"
        if ctes
        else _render_sql_file(name)
    )


def _resolve_dependencies(name: str) -> list[str]:
    header = re.match(r"-- uses: (.*)", _SQL_FILES[name].read_text(encoding="utf-8"))
    direct_dependencies = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            dependency
            for direct in direct_dependencies
            for dependency in (*_resolve_dependencies(direct), direct)
        )
    )


def _render_sql_file(name: str) -> str:
    def expand_macro(match: re.Match) -> str:
        macro, argument = match.groups()
        return (
            build_statement(argument)
            if macro == "statement"
            else _SQL_MACROS[macro].replace("@", argument)
        )

    return re.sub(
        r"\$([a-z_]+)\(([^()]*)\)",
        expand_macro,
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
