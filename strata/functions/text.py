"""Text expressions: whitespace, case, symbols, contacts, splits and names.

Everything here builds a ``Column`` from built-in functions, so it runs inside
whole-stage generated code with no Python on the executors. The only plain
Python is ``snake_case``, which renames columns (schema metadata).
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace when trimming: ASCII controls \t \n \v \f
# \r, the separators \x1c-\x1f, NEL, and every Unicode space, line and paragraph
# separator (category Z, which includes the no-break space).
WS_CLASS = r"\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}"
# The same characters listed one by one, for ``btrim`` (no regex needed).
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85 \xa0\u1680"
            + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Trim leading and trailing Unicode whitespace (``trim`` keeps tabs)."""
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def clean_text(c: str | Column) -> Column:
    """Trim all whitespace and lower-case; nulls stay null."""
    return F.lower(trim_ws(c))


def strip_symbols(c: str | Column) -> Column:
    """Trim, lower-case, then delete every character that is not a letter,
    digit or whitespace. Deleting (not replacing) makes it idempotent."""
    return F.regexp_replace(clean_text(c), rf"[^\p{{L}}\p{{N}}{WS_CLASS}]", "")


def clean_email(c: str | Column) -> Column:
    """Email trimmed and lower-cased; nothing is rejected."""
    return clean_text(c)


def clean_phone(c: str | Column) -> Column:
    """Phone keeping only ASCII digits and '+'; nothing is rejected."""
    return F.regexp_replace(col_of(c), r"[^0-9+]", "")


def split_first_space(c: str | Column) -> tuple[Column, Column]:
    """(text before the first space, text after it or null when none)."""
    parts = F.split(col_of(c), " ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def split_compound(c: str | Column, n: int = 2) -> list[Column]:
    """Split on whitespace runs into ``n`` parts.

    Up to ``n`` tokens fill from the left, padded with ''. With more tokens
    the last ``n-1`` fill the last columns and the rest, joined by one space,
    fill the first.
    """
    tokens = F.split(trim_ws(c), rf"[{WS_CLASS}]+")
    tokens = F.filter(tokens, lambda t: t != F.lit(""))
    size = F.size(tokens)
    out = []
    for i in range(n):
        if i == 0:
            many = F.array_join(F.slice(tokens, 1, size - F.lit(n - 1)), " ")
        else:
            many = F.get(tokens, size - F.lit(n - i))
        few = F.coalesce(F.get(tokens, F.lit(i)), F.lit(""))
        out.append(F.when(col_of(c).isNull(), F.lit(None)).when(size > n, many).otherwise(few))
    return out


def split_address(c: str | Column) -> tuple[Column, Column, Column]:
    """(address_line, city, postcode) from a comma-separated address.

    Parts are trimmed. The postcode is the last word of the last part. With 3+
    parts the city is the second-last part and the line is the parts before it;
    with 2 parts the city is the last part minus its last word; with 1 part the
    city and postcode are ''.
    """
    parts = F.transform(F.split(col_of(c), ","), lambda p: trim_ws(p))
    n = F.size(parts)
    last = F.element_at(parts, -1)
    last_words = F.split(last, rf"[{WS_CLASS}]+")
    postcode = F.element_at(last_words, -1)
    city_two = trim_ws(F.array_join(F.slice(last_words, 1, F.size(last_words) - 1), " "))
    line = (
        F.when(n >= 3, F.array_join(F.slice(parts, 1, n - 2), ", "))
        .otherwise(F.element_at(parts, 1))
    )
    city = F.when(n >= 3, F.element_at(parts, -2)).when(n == 2, city_two).otherwise(F.lit(""))
    post = F.when(n >= 2, postcode).otherwise(F.lit(""))
    nul = col_of(c).isNull()
    return (
        F.when(nul, None).otherwise(line),
        F.when(nul, None).otherwise(city),
        F.when(nul, None).otherwise(post),
    )


def keep_number_chars(c: str | Column) -> Column:
    """Digits and '.' of a money text as a double; empty gives null."""
    kept = F.regexp_replace(col_of(c), r"[^0-9.]", "")
    return F.nullif(kept, F.lit("")).try_cast("double")


def join_labels(c: str | Column, field: str = "label", sep: str = ", ") -> Column:
    """List of objects to a joined label string; null labels skipped, '' when empty."""
    return F.coalesce(
        F.array_join(F.transform(col_of(c), lambda x: x.getField(field)), sep),
        F.lit(""),
    )


# Column-name normalisation -------------------------------------------------

def snake_case(name: str) -> str:
    """Snake-case a column name.

    A name that already contains '_' is only lower-cased. Otherwise spaces and
    hyphens become '_', a '_' goes before a capitalised word and between a
    lower-case letter or digit and an upper-case letter, repeated '_' collapse,
    other symbols are removed, and the result is lower-cased.
    """
    if "_" in name:
        return name.lower()
    out, last = [], ""
    for at, char in enumerate(name):
        before, after = name[at - 1 : at] if at else "", name[at + 1 : at + 2]
        gap = char in " -"
        new_word = "A" <= char <= "Z" and before and ("a" <= after <= "z" or "a" <= before <= "z" or "0" <= before <= "9")
        if (gap or new_word) and last != "_":
            out.append("_")
        if char.isascii() and char.isalnum():
            out.append(char.lower())
        last = "_" if gap else char
    return "".join(out)
