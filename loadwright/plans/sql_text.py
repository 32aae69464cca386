"""Minimal SQL preprocessing before Spark parses it: variables, bracketed identifiers and standard SQL literals."""

import re
from collections.abc import Collection, Mapping
from decimal import Decimal

from loadwright.errors import LoadError
from loadwright.schema import quoted

Variables = Mapping[str, object]

_NAME_PATTERN = r"(?<![\w)\]`])(?:\[[^\]]+\]|\w+)(?:\.(?:\[[^\]]+\]|\w+))*"
_VARIABLE_PATTERN = r"@\[(?P<variable>\w+)\]"
_QUOTED_OR_COMMENT_PATTERN = (
    r"""(?:\b[rR])?'[^']*'|"[^"]*"|`[^`]*`|(?P<comment>--[^\n]*|/\*(?!\+).*?\*/)"""
)
_BARE_CALL_PATTERN = (
    rf"(?is)(?:CALL|EXEC|EXECUTE)\s+(?!IMMEDIATE\b)((?>{_NAME_PATTERN}))(?!\s*\()(.*)"
)


def table_key(name: str) -> str:
    """Normalize a table name for comparison by lowercasing it and removing square brackets."""
    return re.sub(r"[\[\]]", "", name).lower()


def _get_variable(variables: Variables, name: str) -> object:
    if name not in variables:
        raise LoadError(f"variable {name} has no value")
    return variables[name]


def fill_template(template: str, variables: Variables) -> str:
    """Replace ``@[Name]`` placeholders in a template, such as a file name, with the current variable values."""
    return re.sub(
        _VARIABLE_PATTERN,
        lambda match: str(_get_variable(variables, match["variable"])),
        template,
    )


def _to_string_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def inline_variables(sql: str, variables: Variables) -> str:
    """Inline variables as standard SQL literals, for external database queries that cannot use bind parameters."""

    def render_literal(token: re.Match) -> str:
        if not token["variable"]:
            return token[0]
        match _get_variable(variables, token["variable"]):
            case None:
                return "NULL"
            case bool() as flag:
                return "(1 = 1)" if flag else "(1 = 0)"
            case int() | float() | Decimal() as number:
                return f"({number})"
            case value if "\\" in str(value):
                raise LoadError(
                    f"variable {token['variable']} holds a backslash, which databases read differently"
                )
            case value:
                return _to_string_literal(str(value))

    return re.sub(
        f"{_QUOTED_OR_COMMENT_PATTERN}|{_VARIABLE_PATTERN}",
        render_literal,
        sql,
        flags=re.DOTALL,
    )


def bind(
    sql: str, variables: Variables, known_names: Collection[str]
) -> tuple[str, dict[str, object], set[str]]:
    """Return the SQL in Spark's dialect, the session variables it needs, and the ``known_names`` it may reference.

    ``@[Name]`` becomes a session variable, so values are never interpolated into the SQL. Multipart table and function
    names become a single identifier, and backslashes in string literals are treated as ordinary characters.
    """
    session_vars = {}
    referenced = set()
    seen_tokens = ["", ""]

    def rewrite(token: re.Match) -> str:
        text = token[0]
        name = token["variable"]
        prev_tokens = seen_tokens[-2:]
        seen_tokens.append(text.upper())
        value = _get_variable(variables, name) if name else None
        if (
            prev_tokens[1] == "IDENTIFIER"
            and name
            and sql[token.end() :].lstrip().startswith(")")
        ):
            if (key := table_key(str(value))) in known_names:
                referenced.add(key)
                return _to_string_literal(quoted(key)).replace("\\", "\\\\")
        elif prev_tokens in (
            ["FROM", "IDENTIFIER"],
            ["JOIN", "IDENTIFIER"],
            ["EXECUTE", "IMMEDIATE"],
        ):
            # Only Spark can resolve a dynamic table name, so treat every known name as referenced.
            referenced.update(known_names)
        if name:
            # Our variable names are case-sensitive and Spark's are not, so append an index to keep them distinct.
            session_vars[unique_name := f"@{name}#{list(variables).index(name)}"] = (
                value
            )
            return quoted(unique_name)
        if text[-1] in "'\"":
            return text if text[0] in "rR" else text.replace("\\", "\\\\")
        if (key := table_key(text.strip("`"))) in known_names:
            referenced.add(key)
            return text if text.lower() == key and "." not in key else quoted(key)
        return text if text[0] == "`" else text.replace("[", "`").replace("]", "`")

    return (
        re.sub(
            f"{_QUOTED_OR_COMMENT_PATTERN}|{_VARIABLE_PATTERN}|{_NAME_PATTERN}",
            rewrite,
            sql,
            flags=re.DOTALL,
        ),
        session_vars,
        referenced,
    )


def split_statements(sql: str) -> list[str]:
    """Strip comments and split SQL into statements.

    A BEGIN block counts as a single statement, and ``EXEC name @A=1`` is rewritten to Spark's CALL syntax.
    """
    stripped = re.sub(
        _QUOTED_OR_COMMENT_PATTERN,
        lambda token: " " if token["comment"] else token[0],
        sql,
        flags=re.DOTALL,
    )
    if stripped.upper().split()[:1] == ["BEGIN"]:
        return [stripped]
    statements = (
        match[0].strip()
        for match in re.finditer(
            f"(?:{_QUOTED_OR_COMMENT_PATTERN}|[^;])+", stripped, re.DOTALL
        )
    )
    return [_normalize_call(statement) for statement in statements if statement]


def _normalize_call(statement: str) -> str:
    if not (match := re.fullmatch(_BARE_CALL_PATTERN, statement)):
        return statement
    args_sql = re.sub(
        r"('[^']*')|@(\w+)\s*=", lambda token: token[1] or f"{token[2]} => ", match[2]
    )
    return f"CALL {match[1]}({args_sql})"
