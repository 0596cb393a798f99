"""Tests for board parsing and the polling job. All payloads, including the malformed ones, are synthetic."""

import json
import random
from datetime import date
from xml.etree import ElementTree

import pytest

from railtide.plans import boards
from railtide.relational import select, create_small_df
from railtide.sources.board_xml import parse_trains
from railtide.sources.schemas import DEPARTURE_COLUMNS
from railtide.sources.warehouse import Warehouse
from tests.support import at, make_board_payload, collect_sorted_rows, station_id

TRAIN_XML = '<train><date mode="R">15/02/2017 08:04</date>\n<num>000042</num><miss>ZEUS</miss>\n</train>'
BOARD_XML = f'<?xml version="1.0" encoding="UTF-8"?>\n<passages gare="10000001">\n{TRAIN_XML}\n{TRAIN_XML}\n</passages>\n'
XML_FRAGMENTS = [
    "<train>",
    "</train>",
    "<train/>",
    TRAIN_XML,
    "</passages>",
    "<passages/>",
    "<x>",
    "</x>",
    "<x a='>'/>",
    "<term/>",
    "<term> 1 </term>",
    "<etat>held &amp; détourné</etat>",
    "<platform>2</platform>",
    "<numx>1</numx>",
    "<NUM>9</NUM>",
    "<Train><num>9</num></Train>",
    "<Date mode='T'/>",
    "<_VALUE>9</_VALUE>",
    "<mıss>9</mıss>",
    "</NUM>",
    "<!-- note -->",
    "<?note x?>",
    "<![CDATA[<train>]]>",
    "&#233;",
    "&nope;",
    "&",
    "<",
    "]]>",
    "text",
    "\x01",
    " \r\n",
]


def read_with_element_tree(payload):
    try:
        root = ElementTree.fromstring(payload)
    except ElementTree.ParseError:
        return None
    return [
        {
            "pos": position,
            "mode": (
                None if train.find("date") is None else train.find("date").get("mode")
            ),
            **{
                name: (train.findtext(name) or "").strip()
                for name in ("date", "num", "miss", "term", "etat")
            },
        }
        for position, train in enumerate(
            root.findall("train") if root.tag == "passages" else []
        )
    ]


def test_parse_trains_matches_element_tree(spark):
    element_boundaries = [0] + [
        i + 1
        for i, char in enumerate(BOARD_XML)
        if char in ">\n" and BOARD_XML[i + 1 : i + 2] in "<\n"
    ]
    rng = random.Random(3)
    payloads = [
        *(BOARD_XML[:end] for end in range(len(BOARD_XML) + 1)),
        *(
            BOARD_XML[:offset] + BOARD_XML[offset + 1 :]
            for offset in range(BOARD_XML.index("<passages"), len(BOARD_XML))
        ),
        *(
            BOARD_XML[:offset] + fragment + BOARD_XML[offset:]
            for offset in element_boundaries
            for fragment in XML_FRAGMENTS
        ),
        *(
            "".join(rng.choices(XML_FRAGMENTS, k=rng.randint(1, 4)))
            for _ in range(2000)
        ),
        *(
            BOARD_XML.replace("000042", text)
            for text in (" 42\t", "", "4<!-- 3 -->2", "<![CDATA[<42>]]>", "é>", "4<x/>")
        ),
        BOARD_XML.replace(
            "ZEUS", "\n held <!-- why? --> &amp; <![CDATA[turned]]> back\n"
        ),
        BOARD_XML + BOARD_XML[BOARD_XML.index("<passages") :],
        BOARD_XML.replace("passages", "departures"),
        BOARD_XML.replace("<passages", "<!DOCTYPE passages>\n<passages"),
        "\ufeff" + BOARD_XML,
        *(
            BOARD_XML.replace(name, name.upper())
            for name in ("passages", "train", "num", "date", "mode")
        ),
        *(
            BOARD_XML.replace('mode="R"', modes)
            for modes in ('mode="R" MODE="T"', "Mode='T' x='>' mode='R'")
        ),
        BOARD_XML.replace("ZEUS", '<![CDATA[<NUM> <date MODE="T">]]><!-- <NUM> -->'),
        BOARD_XML.replace("gare=", 'xmlns:A="urn:a" A:gare=').replace(
            "miss>", "A:miss>"
        ),
    ]
    payloads_df = create_small_df(
        spark,
        [{"n": n, "payload": text} for n, text in enumerate(payloads)],
        "n int, payload string",
    )
    for n, trains in collect_sorted_rows(
        select(payloads_df, "n", trains=parse_trains("payload"))
    ):
        assert trains == read_with_element_tree(payloads[n]), payloads[n]


def with_entities(declarations, mission="&m;", board=BOARD_XML):
    return board.replace("ZEUS", mission).replace(
        "<passages", f"<!DOCTYPE passages [{declarations}]>\n<passages"
    )


def test_entity_expansion_matches_element_tree_and_rejects_xml_bombs(spark):
    payloads = [
        with_entities('<!ENTITY m "ZEUS">'),
        with_entities(
            "<!ENTITY m 'a &n; &amp; &#233;$1\\'> <!ENTITY n '\"b\" ]>'><!ENTITY m 'second'>"
        ),
        with_entities(
            '<!-- <!ENTITY m "no"> it\'s --><!ELEMENT x ANY><!ENTITY % m "no"><!ENTITY m "yes">'
        ),
        with_entities(
            '<!ENTITY m "&#38;#60;"><!ENTITY lt "&#38;#60;">',
            "&m;&lt;<![CDATA[&m;]]><!-- &m; -->&amp;m;",
        ),
        with_entities("<!ENTITY m '<term>7&#60;/term>'>", "</miss>&m;<miss>").replace(
            "<miss></miss>", ""
        ),
        with_entities("<!ENTITY m 'R\"'>", board=BOARD_XML.replace('"R"', '"&m;"')),
        with_entities('<!ENTITY m "">'),
        with_entities('<!ENTITY other "unused">'),
        with_entities('<!ENTITY m "&n;"><!ENTITY n "&m;">'),
        with_entities('<!ENTITY m "<open>">'),
        with_entities(f'<!ENTITY m SYSTEM "file://{__file__}">'),
        with_entities('<!ENTITY far SYSTEM "unused.xml"><!ENTITY m "near">'),
        BOARD_XML.replace("ZEUS", '<![CDATA[<!ENTITY m "no">]]>&m;'),
    ]
    billion_laughs = "".join(
        f'<!ENTITY m{n or ""} "{f"&m{n + 1};" * 10}">' for n in range(12)
    )
    quadratic_blowup = with_entities(f'<!ENTITY m "{"ha" * 25_000}">', "&m;" * 50_000)
    xml_bombs = [
        with_entities(f'{billion_laughs}<!ENTITY m12 "ha">'),
        quadratic_blowup,
        with_entities("<!ENTITY" + "<!--" * 200_000),
    ]
    rows = [{"n": n, "payload": text} for n, text in enumerate(payloads + xml_bombs)]
    parsed_rows = collect_sorted_rows(
        select(
            create_small_df(spark, rows, "n int, payload string"),
            "n",
            trains=parse_trains("payload"),
        )
    )
    assert [trains for _, trains in parsed_rows] == [
        *map(read_with_element_tree, payloads),
        None,
        None,
        None,
    ]
    assert parsed_rows[0][1][0]["miss"] == "ZEUS"


def test_large_board_is_not_truncated(spark, network):
    trains = [(train % 15_000, "15/02/2017 08:00") for train in range(20_000)]
    network.poll(1, 0, at("07:00"), make_board_payload(*trains))
    network.poll(
        2, 0, at("07:00"), make_board_payload(*trains).replace("ZEUS", "&#90;EUS")
    )
    counts_df = (
        boards.board_normalize(spark, network.write())
        .groupBy("poll_id", "miss")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(1, "ZEUS", 15_000), (2, "ZEUS", 15_000)]


def test_deduplication_keeps_first_listing_per_service_day(spark, network):
    departure_times = ("16/02/2017 02:59", "16/02/2017 01:26", "16/02/2017 03:00")
    network.poll(
        1,
        0,
        at("02:59:30.5", "2017-02-16"),
        make_board_payload(*((7, time) for time in departure_times)),
    )
    normalized_df = boards.board_normalize(spark, network.write())
    columns = (
        "train_pos",
        "day_train_num",
        "expected_passage_day",
        "expected_passage_time",
        "data_freshness",
    )
    assert collect_sorted_rows(normalized_df, *columns) == [
        (0, "20170215_000007", date(2017, 2, 15), "26:59:00", -30),
        (2, "20170216_000007", date(2017, 2, 16), "03:00:00", 29),
    ]


def test_precedence_of_estimates(spark, network, output_dir):
    def make_listing(minute):
        return (1, f"15/02/2017 08:{minute}")

    network.seen(1, dict.fromkeys((0, 1, 6), "08:00:00"))
    network.seen(1, {2: "08:00:00"}, request_day="Unknown")
    network.poll(1, 0, at("06:59:59.9"), make_board_payload(make_listing(11)))
    network.poll(2, 1, at("07:00"), make_board_payload(make_listing(12)))
    network.poll(3, 2, at("05:00"), make_board_payload(make_listing(13)))
    network.poll(
        4,
        3,
        at("07:00:00.5"),
        make_board_payload((2, "15/02/2017 09:00"), make_listing(59)),
    )
    network.poll(5, 3, at("07:00:00.5"), make_board_payload(make_listing(14)))
    network.poll(6, 4, at("07:00"), make_board_payload(make_listing(10)))
    network.poll(7, 4, at("07:00"), make_board_payload(make_listing(15)))
    network.poll(
        8,
        5,
        at("07:00"),
        make_board_payload(make_listing(16)).replace("<miss>ZEUS</miss>", ""),
    )
    network.poll(9, 5, at("07:00"), make_board_payload(make_listing(16)))
    network.poll(10, 6, at("07:30"), make_board_payload(make_listing(17)))
    data_dir = network.write()
    polled_stations = [f"{station_id(station)}1" for station in range(6)]

    merged_df = boards.board_cycle_ingest(
        spark, data_dir, stations=polled_stations, output_dir=output_dir
    )
    first_train_df = merged_df.where("day_train_num = '20170215_000001'")
    assert collect_sorted_rows(
        first_train_df, "station_id", "expected_passage_time", "miss"
    ) == [
        (station_id(0), "08:00:00", "ZEUS"),
        (station_id(1), "08:12:00", "ZEUS"),
        (station_id(2), "08:13:00", "ZEUS"),
        (station_id(3), "08:14:00", "ZEUS"),
        (station_id(4), "08:15:00", "ZEUS"),
        (station_id(5), "08:16:00", None),
        (station_id(6), "08:00:00", "ZEUS"),
    ]
    replayed_df = boards.board_cycle_ingest(
        spark, data_dir, stations=polled_stations, output_dir=output_dir
    )
    assert collect_sorted_rows(replayed_df) == collect_sorted_rows(merged_df)


def test_ingest_requires_eight_character_station_codes(spark, small_data):
    with pytest.raises(ValueError, match="8 characters"):
        boards.board_cycle_ingest(spark, small_data, stations=["1000017"])


def test_replay_ignores_polls_after_snapshot_time(spark, network):
    network.trip(1, ["07:50:00", "09:10:00"])
    network.poll(
        1, 1, at("08:00:00.000001"), make_board_payload((1, "15/02/2017 09:12"))
    )
    network.poll(2, 1, at("09:00"), make_board_payload((1, "15/02/2017 09:00")))
    replay_df = boards.strict_replay_delays(
        spark, network.write(), day="20170215"
    ).where("endswith(stop_id, '1')")
    assert collect_sorted_rows(
        replay_df, "snapshot_ts", "known_delay", "passed_realtime"
    ) == [
        (at("08:00"), None, None),
        (at("08:30"), 120, False),
        (at("09:00"), -600, True),
    ]


def test_json_export_round_trips_all_rows(spark, network, output_dir):
    network.seen(1, ["08:00:00"], etat='held & "détourné"\n', train_num="007")
    network.seen(2, ["08:05:00"], miss=None)
    data_dir = network.write()
    expected = [
        {name: row.get(name) for name in DEPARTURE_COLUMNS}
        for row in network.tables["departures"]
    ]

    exported_df = boards.departures_json_export(spark, data_dir, output_dir=output_dir)
    export_dir = (
        Warehouse(spark, data_dir, output_dir).result("departures_json").locations()[""]
    )
    assert (
        list(map(json.loads, collect_sorted_rows(exported_df, "json_record")))
        == expected
    )
    assert (
        list(map(json.loads, collect_sorted_rows(spark.read.text(export_dir), "value")))
        == expected
    )


def test_responding_stations_overwrites_previous_output(spark, network, output_dir):
    network.seen(1, {5: "08:00:00"})
    boards.responding_stations(spark, network.write(), output_dir=output_dir)
    network.tables["departures"].clear()
    network.seen(1, ["08:00:00"], station_id="0000017")
    boards.responding_stations(spark, network.write(), output_dir=output_dir)
    result_dir = (
        Warehouse(spark, str(network.folder), output_dir)
        .result("responding_stations")
        .locations()[""]
    )
    assert collect_sorted_rows(spark.read.text(result_dir), "value") == ["0000017"]
