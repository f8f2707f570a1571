"""Column expressions shared by the jobs.

Every function returns a native Spark ``Column``, so it runs inside whole-stage
code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FOLDER_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_fields(text: str | Column, fields: str) -> Column:
    """``fields`` of a JSON object; a field of another type is null, of a repeated one the last counts."""
    return F.from_json(_col(text), fields, STRICT_JSON)


def whole_json_object(text: str | Column, fields: str) -> Column:
    """``fields`` of the JSON object that is the whole text; null if the text is anything else.

    The parser stops at the end of the first value. In an array with a mark behind it, the text is
    one whole value exactly if the mark comes second.
    """
    marked = F.concat(F.lit("["), _col(text), F.lit(',{"<end>":true}]'))
    values = F.from_json(marked, f"array<struct<{fields}, `<end>`: boolean>>", STRICT_JSON)
    # The filter refers to the parsed values several times but parses them once.
    whole = F.filter(F.array(values), lambda v: (F.size(v) == 2) & F.get(v, F.lit(1)).getField("<end>"))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def is_whole_json(text: str | Column) -> Column:
    """Whether the whole text is one JSON value of any kind."""
    values = F.from_json(F.concat(F.lit("["), _col(text), F.lit(',"<end>"]')), "array<string>", STRICT_JSON)
    whole = F.filter(F.array(values), lambda v: (F.size(v) == 2) & (F.get(v, F.lit(1)) == "<end>"))
    return F.coalesce(F.size(whole) == 1, F.lit(False))


def folder_of(path: str | Column) -> Column:
    """The first path segment: the text before the first '/', or the whole path."""
    return F.substring_index(_col(path), "/", 1)


def file_name_of(path: str | Column) -> Column:
    """The last path segment."""
    return F.substring_index(_col(path), "/", -1)


def parse_iso_date(text: str | Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null when the text is not a real calendar date."""
    t = _col(text)
    return F.when(t.rlike(DATE_FOLDER_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def snapshot_date_from_path(path: str | Column = "source_path") -> Column:
    """The snapshot date a landed file belongs to, read from its folder.

    Folders that are not a valid ``yyyy-MM-dd`` date (``2026-02-30``, ``2026-01-05-old``,
    ``scratch``) give null, so their rows are ignored downstream.
    """
    return parse_iso_date(folder_of(path))


def region_from_path(path: str | Column = "source_path") -> Column:
    """The search region of a landed listing file ``<folder>/<folder>-<region>.json``.

    The leading ``<folder>-`` is removed from the file name, and the region ends at the
    first '.' or space, so a re-landed ``<date>-<region> (1).json`` maps to its region.
    """
    p = _col(path)
    name = file_name_of(p)
    prefix = F.concat(folder_of(p), F.lit("-"))
    rest = F.when(F.startswith(name, prefix), F.substr(name, F.length(prefix) + 1)).otherwise(name)
    return F.regexp_extract(rest, r"^([^. ]*)", 1)


def option_names(options: str | Column = "options") -> Column:
    """Non-null option marketing names joined by ', ' in list order.

    An empty list gives '' and a null list stays null (``concat_ws`` would turn a null
    list into '', which is why ``array_join`` is used).
    """
    return F.array_join(_col(options).getField("marketingName"), ", ")


def markup(advertised: str | Column, msrp: str | Column) -> Column:
    """Advertised price minus total MSRP; null if either is null, zero and negatives kept."""
    return _col(advertised) - _col(msrp)


def key_from_file_name(name: str | Column) -> Column:
    """The dealer code of a document file: its name up to the first dot."""
    return F.substring_index(_col(name), ".", 1)


def first_channel(items: Column, channel: str, value_field: str) -> Column:
    """Value of the first contact entry whose channel code is exactly ``channel``.

    ``items`` is an array of ``struct<channelCode: struct<value>, <value_field>: struct<value>>``.
    Matching is exact: case and spaces count, so 'website' never matches 'Website'.
    ``get`` returns null for an empty match instead of failing under ANSI mode.
    """
    hits = F.filter(items, lambda x: x.getField("channelCode").getField("value") == F.lit(channel))
    return F.get(hits, 0).getField(value_field).getField("value")


def strip_white_space(c: str | Column) -> Column:
    """The text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank(c: str | Column) -> Column:
    """True when the value is null or only white space."""
    v = _col(c)
    return v.isNull() | (strip_white_space(v) == F.lit(""))


def exact_average(total: Column, count: Column) -> Column:
    """Decimal sum divided by a count, as a double.

    Casting the exact decimal sum before dividing gives the same double as SQL
    engines that average decimals in double precision.
    """
    return total.cast("double") / count
