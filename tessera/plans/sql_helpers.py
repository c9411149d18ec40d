"""Shared fragments for the reference SQL (DuckDB dialect) written beside each job."""


def lenient_number_sql(col: str, type_name: str = "DOUBLE") -> str:
    """Text read as a number the way a lenient cast does; anything else null."""
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"OR regexp_full_match(lower({t}), '[+-]?(nan|inf|infinity)') THEN TRY_CAST({t} AS {type_name}) END"
    )


def digits_number_sql(col: str) -> str:
    """Only the digits of a text, read as a double; no digits gives null."""
    d = f"regexp_replace({col}, '[^0-9]', '', 'g')"
    return f"CASE WHEN {d} <> '' THEN CAST({d} AS DOUBLE) END"


def json_int_sql(doc: str, field: str, type_name: str = "INTEGER") -> str:
    """An integer field of a JSON text; null when missing, null or not an integer."""
    return (
        f"CASE WHEN json_type({doc}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract({doc}, '$.{field}') AS {type_name}) END"
    )


def json_text_sql(doc: str, field: str) -> str:
    """A field of a JSON text as text; JSON null gives null."""
    return f"CASE WHEN json_type({doc}, '$.{field}') <> 'NULL' THEN json_extract_string({doc}, '$.{field}') END"
