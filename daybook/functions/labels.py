"""Label-set column functions: series identity and text rendering.

A series is a metric name, a job and an open map of labels. The map's order
varies between producers, so identity is the labels as a JSON object with
keys sorted by code point and no spaces (non-ASCII left as is).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_labels(labels, names: Iterable[str]) -> Column:
    """The label map without the given names."""
    names = list(names)
    m = _col(labels)
    if not names:
        return m
    return F.map_filter(m, lambda k, v: ~k.isin(names))


def sorted_entries(labels) -> Column:
    """Map entries as an array of (key, value) structs sorted by key."""
    return F.sort_array(F.map_entries(_col(labels)))


def labels_json(labels) -> Column:
    """Order-independent JSON text of a label map: sorted keys, no spaces."""
    return F.to_json(F.map_from_entries(sorted_entries(labels)))


def series_key(labels, drop: Iterable[str] = ("biz_date",)) -> Column:
    """Series identity of a label map after dropping per-sample labels."""
    return labels_json(drop_labels(labels, drop))


def escape_label_value(v) -> Column:
    """Escape backslash, double quote and newline as in the text exposition format."""
    x = F.replace(_col(v), F.lit("\\"), F.lit("\\\\"))
    x = F.replace(x, F.lit('"'), F.lit('\\"'))
    return F.replace(x, F.lit("\n"), F.lit("\\n"))


def render_labels(labels) -> Column:
    """``{k="v",...}`` over a map's entries sorted by key; '' for an empty map."""
    entries = sorted_entries(labels)
    parts = F.transform(
        entries,
        lambda e: F.concat(e["key"], F.lit('="'), escape_label_value(e["value"]), F.lit('"')),
    )
    return F.when(F.size(entries) == 0, F.lit("")).otherwise(
        F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))
    )


def selector_text(metric_name, labels) -> Column:
    """``name{k="v",...}``: the series as a matcher, no braces without labels."""
    return F.concat(F.coalesce(_col(metric_name), F.lit("")), render_labels(labels))


def with_label(labels, key: str, value) -> Column:
    """The map with ``key`` set to ``value``; unchanged when value is null or ''."""
    v = _col(value)
    m = drop_labels(labels, [key])
    return F.when(v.isNull() | (v == ""), m).otherwise(
        F.map_concat(m, F.create_map(F.lit(key), v))
    )
