"""Parse a CSV line into fields, with RFC 4180 quoting.

``from_csv`` needs the number of fields in advance, but headers can have any number of columns.
Splitting is also much cheaper for the many lines that contain no quotes.

These functions accept and return SQL strings. A SQL expression needs one Py4J call, whereas a
``Column`` needs several per subexpression, repeated for every field and every micro-batch.
"""

# A quoted or unquoted field and its comma. Possessive quantifiers avoid recursion on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_fields(line: str) -> str:
    """Split a line into an array of fields, keeping quotes. See :func:`unquote_field`."""
    return f"""
        CASE
            WHEN contains({line}, '"') THEN regexp_extract_all({line} || ',', '{_FIELD_PATTERN}', 1)
            ELSE split({line}, ',')
        END
    """


def unquote_field(field: str) -> str:
    """Unquote and unescape a field. An empty field becomes null, even if quoted."""
    return f"""
        CASE
            WHEN {field} IN ('', '""') THEN NULL
            WHEN startswith({field}, '"') AND endswith({field}, '"')
                THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
            ELSE {field}
        END
    """


def parse_header_names(line: str) -> str:
    """Parse column names from a header line. Unnamed columns get an empty string."""
    return f"transform({split_fields(line)}, field -> coalesce({unquote_field('field')}, ''))"
