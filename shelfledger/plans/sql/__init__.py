"""What the queries return, stated once more in plain DuckDB SQL. The tests compare the two.

The statements favour being obviously right over being fast. Each file is one SELECT over the input
tables and over the results of other files, which it refers to by name. ``a[b := c]`` stands for the
result ``a`` computed from ``c`` in place of ``b``. Times come out as UTC timestamps without a zone.
"""

import re
from importlib.resources import files

# The code points that count as white space in identifiers, in DuckDB's pattern syntax.
_WHITE_SPACE = r"\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"

_SQL_TEMPLATES = {
    entry.name.removesuffix(".sql"): entry.read_text("utf-8").replace(
        "<white space>", _WHITE_SPACE
    )
    for entry in files(__name__).iterdir()
    if entry.name.endswith(".sql")
}
_INPUT_PATTERN = re.compile(r"(?:FROM|JOIN|:=) (\w+)\b(?!\[)")
_VARIANT_PATTERN = re.compile(r"(\w+)\[(\w+) := (\w+)\]")


def has_statement(name: str) -> bool:
    """Whether the result ``name`` is stated in SQL."""
    return name in _SQL_TEMPLATES


def build_statement(name: str, **replaced: str) -> str:
    """One self-contained statement for the result ``name``, with some of its inputs ``replaced`` by others."""
    parts = {old: f"SELECT * FROM {new}\n" for old, new in replaced.items()}

    def define(part: str) -> None:
        if part in _SQL_TEMPLATES and part not in parts:
            for used in _INPUT_PATTERN.findall(_SQL_TEMPLATES[part]):
                define(used)
            parts[part] = _VARIANT_PATTERN.sub(
                lambda found: f"({build_statement(found[1], **{found[2]: found[3]})})",
                _SQL_TEMPLATES[part],
            )

    define(name)
    definitions = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
