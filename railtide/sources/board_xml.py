"""Parser for departure board XML: a ``<passages>`` root with one ``<train>`` per upcoming departure.

XML parsing dominates ingestion cost, and nearly every board uses the same simple layout. A board that fully
matches that layout takes a fast path using string functions, at a third of the cost. Anything else falls back
to the XML parser. The tests check both paths against an independent reference parser.
"""

from railtide.functions import Sql
from railtide.functions.logic import let
from railtide.functions.parsing import full_match
from railtide.functions.xml import (
    TEXT_FIELD,
    expand_entities,
    parse_document,
    root_name,
    element_text,
)

# Element names in the source XML. Besides its date, a train has a number, a mission code, a terminus and a status.
_ROOT_TAG = "passages"
_TEXT_TAGS = ("num", "miss", "term", "etat")
_ELEMENTS = [
    f"date: struct<{TEXT_FIELD}, _mode: string>",
    *(f"{name}: struct<{TEXT_FIELD}>" for name in _TEXT_TAGS),
]
_SCHEMA = f"train array<struct<{', '.join(_ELEMENTS)}>>"

# The simple layout: the date comes first, train fields are not nested, and text is printable without entities.
_TRAIN_PREFIX = '<train><date mode="'
_TEXT_PATTERN = r"[ -%(-;=?-~\xA0-\x{D7FF}]*+"
_SIMPLE_TRAIN_PATTERN = rf'{_TRAIN_PREFIX}\w">{_TEXT_PATTERN}</date>(?:[ \r\n]++|<(?!date)([a-z]++)(?:/>|>{_TEXT_PATTERN}</\1>))*+</train>'
_SIMPLE_BOARD_PATTERN = (
    r'(?:<\?xml version="1\.0" encoding="UTF-8"\?>)?[ \r\n]*+'
    rf'<{_ROOT_TAG} gare="[\w ]*+">(?:[ \r\n]++|{_SIMPLE_TRAIN_PATTERN})*+</{_ROOT_TAG}>[ \r\n]*+'
)


def parse_trains(payload: Sql) -> Sql:
    """Parse a payload into an array of trains: empty for a non-board document, null for malformed XML.

    Each train is a struct of its position ``pos``, ``date``, ``mode`` and the text fields (trimmed, empty if absent).
    """
    fallback = let(_parse_as_xml("document"), document=expand_entities(payload))
    return f"if({full_match(payload, _SIMPLE_BOARD_PATTERN)}, {_parse_by_splitting(payload)}, {fallback})"


def _parse_by_splitting(payload: Sql) -> Sql:
    fragments = (
        f"filter(split({payload}, '{_TRAIN_PREFIX}'), (piece, place) -> place > 0)"
    )
    fields = ", ".join(
        f"trim(regexp_extract(piece, '<{name}>([^<]*)')) AS {name}"
        for name in _TEXT_TAGS
    )
    date = "trim(substr(substring_index(piece, '<', 1), 4))"
    return f"transform({fragments}, (piece, pos) -> struct(pos AS pos, {date} AS date, left(piece, 1) AS mode, {fields}))"


def _parse_as_xml(payload: Sql) -> Sql:
    fields = ", ".join(
        f"{element_text('train.' + name)} AS {name}" for name in _TEXT_TAGS
    )
    train = f"struct(pos AS pos, {element_text('train.date')} AS date, train.date._mode AS mode, {fields})"
    trains = f"transform(if({root_name(payload)} = '{_ROOT_TAG}', board.train, NULL), (train, pos) -> {train})"
    return f"get(transform({parse_document(payload, _SCHEMA)}, board -> coalesce({trains}, array())), 0)"
