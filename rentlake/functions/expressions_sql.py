"""DuckDB SQL equivalents of this package's column expressions, used by the ``*_sql`` versions of the jobs."""


def day(text: str) -> str:
    is_well_formed = rf"regexp_full_match({text}, '\d\d\d\d_\d\d_\d\d') AND NOT starts_with({text}, '0000')"
    return f"CASE WHEN {is_well_formed} THEN try_strptime({text}, '%Y_%m_%d')::DATE END"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def integer(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT)"


def decimal(text: str) -> str:
    pattern = r"^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$"
    return finite_or_null(f"try_cast(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)")


def list_mean(values: str) -> str:
    return f"CASE WHEN list_count({values}) = len({values}) THEN list_avg({values}) END"


def correlation(x: str, y: str) -> str:
    x, y = (
        f"CASE WHEN isfinite({x}) AND isfinite({y}) THEN {expr} END" for expr in (x, y)
    )
    return f"CASE WHEN count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1 THEN corr({x}, {y}) END"


def normalized(name: str) -> str:
    return rf"regexp_replace(lower({name}), '[\x{{300}}-\x{{36F}}]', '', 'g')"


def folded(name: str) -> str:
    unaccented = _map_characters(
        normalized(name), "IF(unicode(c) BETWEEN 192 AND 383, strip_accents(c), c)"
    )
    return f"trim({unaccented}, ' ')"


def edit_distance(text: str, name: str) -> str:
    """Build a character-level Levenshtein distance expression.

    DuckDB compares bytes, so for non-ASCII input each character is encoded as a single byte derived from its position
    in ``name``, which must be short.
    """
    encoded_args = ", ".join(
        _map_characters(expr, f"chr(1 + instr({name}, c)::INT)")
        for expr in (text, name)
    )
    is_ascii = f"strlen({text} || {name}) = length({text} || {name})"
    return (
        f"IF({is_ascii}, levenshtein({text}, {name}), levenshtein({encoded_args}))::INT"
    )


def _map_characters(text: str, replacement: str) -> str:
    characters = f"regexp_extract_all({text}, '(?s).')"
    return f"IF({text} = '', '', array_to_string([{replacement} FOR c IN {characters}], ''))"
