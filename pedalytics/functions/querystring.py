"""URL query strings as arrays of (name, value) pairs, with built-in
higher-order functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decode(text: Column) -> Column:
    # '+' is a space; a malformed escape keeps the raw text
    return F.coalesce(F.try_url_decode(text), text)


def pairs(query: Column) -> Column:
    """``a=1&b=&c`` as ``[{name: a, value: 1}, {name: b, value: ''},
    {name: c, value: ''}]``, URL-decoded, empty segments skipped."""
    parts = F.filter(F.split(F.coalesce(query, F.lit("")), "&"), lambda p: F.length(p) > 0)
    return F.transform(
        parts,
        lambda p: F.struct(
            _decode(F.substring_index(p, "=", 1)).alias("name"),
            F.when(F.instr(p, "=") > 0, _decode(F.substring(p, F.instr(p, "=") + 1, 1 << 30)))
            .otherwise(F.lit(""))
            .alias("value"),
        ),
    )


def first_value(qs_pairs: Column, name: str) -> Column:
    return F.get(F.filter(qs_pairs, lambda p: p["name"] == name), 0)["value"]


def last_value(qs_pairs: Column, name: str) -> Column:
    return F.try_element_at(F.filter(qs_pairs, lambda p: p["name"] == name), F.lit(-1))["value"]


def encode(text: Column) -> Column:
    """Form encoding: space as ``+``; letters, digits and ``_.-~`` kept;
    everything else as upper-case UTF-8 ``%XX``."""
    return F.replace(F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def cleaned(qs_pairs: Column, drop: str = "key") -> Column:
    """Drop pairs named ``drop`` and blank values, keep one pair per name
    with its last value (names in order of first appearance), re-encode."""
    kept = F.filter(qs_pairs, lambda p: (p["name"] != drop) & (p["value"] != ""))
    names = F.array_distinct(F.transform(kept, lambda p: p["name"]))
    rendered = F.transform(
        names,
        lambda n: F.concat(
            encode(n), F.lit("="),
            encode(F.try_element_at(F.filter(kept, lambda p: p["name"] == n), F.lit(-1))["value"]),
        ),
    )
    return F.array_join(rendered, "&")
