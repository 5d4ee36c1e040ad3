"""Field-level rules of the agreement documents, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Owner placeholders that mean "no owner" (whole value, case-sensitive).
OWNER_PLACEHOLDERS = ["Null", "NA", "None"]

# Text shown for a rebate flag of 1; anything else shows as '-'.
GROUP_REBATE_YES = "Yes - See Group Program Detail"
DASH = "-"


def status_is(col: Column, word: str) -> Column:
    """Queue-status comparison: trailing blanks removed, case ignored."""
    return F.lower(F.rtrim(col)) == F.lit(word.lower())


def join_names(cols: list[Column], sep: str = "; ", drop: list[str] = OWNER_PLACEHOLDERS) -> Column:
    """Join the values that are not null, empty or a placeholder; '' if none remain."""
    kept = F.filter(F.array(*cols), lambda v: v.isNotNull() & (v != F.lit("")) & ~v.isin(*drop))
    return F.array_join(kept, sep)


def labelled_regions(ind: Column, em: Column, own_labels: bool = False) -> Column:
    """``'Ind: '`` followed by the non-null regions joined by ``', EM: '``.

    With no industrial region the other one is labelled ``Ind:`` too, as
    the contract document has always shown it, unless ``own_labels`` is set.
    """
    if own_labels:
        return F.when(ind.isNull() & em.isNotNull(), F.concat(F.lit("EM: "), em)).otherwise(labelled_regions(ind, em))
    return F.concat(F.lit("Ind: "), F.concat_ws(", EM: ", ind, em))


# Second '/'-separated segment; a backslash escapes the next character.
_SEGMENT_PREFIX = r"(?s)^(?:[^/\\]|\\.)*+/"
_SEGMENT = _SEGMENT_PREFIX + r"((?:[^/\\]|\\.)*+\\?)"


def path_segment(col: Column) -> Column:
    """Text between the first and second unescaped '/', to the end if no
    second, the whole value if there is no '/'.  Possessive quantifiers keep
    the match linear on very long values."""
    return F.when(col.rlike(_SEGMENT_PREFIX), F.regexp_extract(col, _SEGMENT, 1)).otherwise(col)


def clean_term(col: Column, whole_value: bool = False) -> Column:
    """Pricing-text cleanup: drop ``Tier`` + one character + digit + non-digit,
    then replace every ``No`` (even inside words) with ``-``; null -> ``-``.
    The one character may be any but a line feed.  With ``whole_value`` only a
    value that is ``No`` as a whole is replaced."""
    stripped = F.regexp_replace(col, r"Tier[^\n]\d\D", "")
    if whole_value:
        return F.coalesce(F.when(stripped == "No", F.lit(DASH)).otherwise(stripped), F.lit(DASH))
    return F.coalesce(F.replace(stripped, F.lit("No"), F.lit(DASH)), F.lit(DASH))


def dash_if_null(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(DASH))


def flag_label(col: Column, yes: str = GROUP_REBATE_YES, no: str = DASH) -> Column:
    return F.when(col == 1, F.lit(yes)).otherwise(F.lit(no))


def us_date(col: Column) -> Column:
    """Date or timestamp as ``MM/dd/yyyy``."""
    return F.date_format(col.cast("date"), "MM/dd/yyyy")


def iso_timestamp(col: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` only when microseconds are non-zero.

    Taken from the text of the value: a formatter would apply the session's
    time zone and move times that its clock changes skip.
    """
    shown = col.cast("string")
    whole = F.translate(F.substring_index(shown, ".", 1), " ", "T")
    return F.when(~shown.contains("."), whole).otherwise(
        F.concat(whole, F.lit("."), F.rpad(F.substring_index(shown, ".", -1), 6, "0")))


def document_name(group: Column, key: Column) -> Column:
    """``<group>_<key>.xml``; null when the group is null."""
    return F.concat(group, F.lit("_"), key.cast("string"), F.lit(".xml"))


_NAME_PATTERN = r"(?s)\A(.+)_([0-9]+)\.xml\z"
# A name gives its key also where the group before it is missing.
_KEY_PATTERN = r"_([0-9]+)\.xml\z"


def name_group(file_name: Column) -> Column:
    """Business group of a document name: the text before its last '_'."""
    return F.when(file_name.rlike(_NAME_PATTERN), F.regexp_extract(file_name, _NAME_PATTERN, 1))


def name_key(file_name: Column) -> Column:
    """Profile key of a document name: the digits after its last '_'."""
    return F.when(file_name.rlike(_NAME_PATTERN),
                  F.regexp_extract(file_name, _NAME_PATTERN, 2).try_cast("bigint"))


def built_key(file_name: Column) -> Column:
    """Profile key of a document name of any group, a nameless one included."""
    return F.when(file_name.rlike(_KEY_PATTERN), F.regexp_extract(file_name, _KEY_PATTERN, 1).try_cast("bigint"))


def family_of(category: Column) -> Column:
    """Product family section of a code category: Stanadyne, Baldwin or General.

    Matched at the very start, ignoring case; a null category has none.
    """
    lower = F.lower(category)
    return (F.when(category.isNull(), F.lit(None).cast("string"))
             .when(lower.startswith("stanadyne"), F.lit("Stanadyne"))
             .when(lower.startswith("baldwin"), F.lit("Baldwin"))
             .otherwise(F.lit("General")))
