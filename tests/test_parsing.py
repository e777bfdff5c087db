"""Test strict parsing of numbers and JSON. All malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hourloom.functions import json_values
from hourloom.functions.numbers import parse_integer
from hourloom.operators.entries import filter_period, with_task
from hourloom.operators.members import flatten_members
from hourloom.operators.tasks import current_tasks
from hourloom.scratch import materialize
from hourloom.sources import payloads, saved_files
from tests.builders import entry, frame, collect_sorted


def parse_tasks(spark, json_strings):
    df = spark.createDataFrame(list(enumerate(json_strings)), "n INT, task STRING")
    return [
        row[1:] for row in collect_sorted(with_task(df), "n", "task_id", "task_name")
    ]


def create_responses_df(spark, *bodies):
    rows = [(n, 200, body) for n, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "n INT, http_status INT, body STRING")


@pytest.fixture(params=["whole", "in parts"])
def either_parser(request, monkeypatch):
    """Run the test with both the default and large-payload parsers, which must produce the same results."""
    if request.param == "in parts":
        monkeypatch.setattr(json_values, "VARIANT_BYTES", 30)


def test_parse_integer(spark):
    cases = {"0": 0, "-0": 0, "007": 7, "-9999999999999": -9999999999999}
    cases |= dict.fromkeys(
        ["", "-", "+1", " 1", "1 ", "1\n", "1.0", "1e3", "١", "10000000000000"]
    )
    df = spark.createDataFrame([(text,) for text in cases], "text STRING")
    assert dict(df.select("text", parse_integer("text")).collect()) == cases


def test_parse_task_json(spark):
    cases = {
        '{"id":"a","name":"plain"}': ("a", "plain"),
        '{"id":"a","name":""}': ("a", ""),
        '{"id":"","name":"x"}': ("", "x"),
        '\n {"name": "\\u00e7\\n\\"", "more": {"id": "b"}, "id": "a"}\t': ("a", 'ç\n"'),
        '{"id": 12, "name": 2.0}': ("12", "2.0"),
        '{"id": "a", "id": "b"}': ("b", None),
        '{"id": "{a}", "name": "[1]"}': ("{a}", "[1]"),
        '{"id": "a", "name": {"x": 1}}': ("a", None),
        '{"id": ["a"], "name": true}': (None, None),
        '{"ID": "a"}': (None, None),
    }
    malformed = [
        '{"id":"a","name":"x"} x',
        '{"id":"a"}{}',
        '{"id":"a"},{}',
        '{"id":"a"}]',
        '[{"id":"a"}]',
    ]
    malformed += ["{'id':'a'}", "", "0", None]
    malformed += [
        '{"id":"a",}',
        '{"id":"a","n":NaN}',
        '{"id":"a","name":"tab\t"}',
        '"{\\"id\\":\\"a\\"}"',
    ]
    cases |= dict.fromkeys(malformed, (None, None))
    assert dict(zip(cases, parse_tasks(spark, cases))) == cases


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text(), st.none() | st.text(), st.booleans()),
        min_size=1,
        max_size=40,
    )
)
def test_task_id_and_name_round_trip_through_json(spark, tasks):
    texts = [
        json.dumps({"id": i, "name": n}, ensure_ascii=escape, separators=(",", ":"))
        for i, n, escape in tasks
    ]
    assert parse_tasks(spark, texts) == [task[:2] for task in tasks]


def test_type_mismatch_nulls_only_affected_field(spark, either_parser):
    items = [
        7,
        {
            "id": 1,
            "task": 0,
            "start": 5,
            "end": 5.0,
            "duration": "-5",
            "user": {"id": str(2**63 - 1), "username": []},
        },
        {
            "id": {},
            "task": '{"id": "a"}',
            "description": "{not json",
            "user": "Ana",
            "start": [1],
        },
    ]
    validated_df = payloads.check_entry_responses(
        create_responses_df(spark, json.dumps({"data": items}))
    )
    assert collect_sorted(payloads.response_entries(validated_df)) == [
        (0, None, False, None, None, None, None, None, None, None, None),
        (1, "1", True, None, None, None, 5, None, -5, 2**63 - 1, None),
        (2, None, False, None, None, "{not json", None, None, None, None, None),
    ]


def test_invalid_response_reasons(spark):
    cases = {
        '{"data": []}': None,
        '{"data": [{}]': "malformed",
        '{"data": []} x': "malformed",
        "[]": "malformed",
    }
    cases |= {
        None: "malformed",
        '{"data": "[]"}': "no_data",
        '{"data": null}': "no_data",
        "{}": "no_data",
    }
    validated_df = payloads.check_entry_responses(create_responses_df(spark, *cases))
    assert [
        reason for _, reason in collect_sorted(validated_df, "n", "reason")
    ] == list(cases.values())


def test_duplicate_snapshot_key_keeps_last_value(spark, either_parser):
    body = '{"k": {"id": "old"}, "a.b[0]": null, "": 3, "k": {"id": "new", "list": {"name": "Alpha"}}}'
    docs_df = payloads.extract_task_docs(
        payloads.validate_task_snapshots(create_responses_df(spark, body))
    )
    expected = [("", None, None), ("a.b[0]", None, None), ("k", "new", "Alpha")]
    assert collect_sorted(docs_df, "task_key", "task_id", "task_list.name") == expected


def test_empty_teams_and_members_keep_their_positions(spark, either_parser):
    members = [None, {"user": {"id": "7", "username": "Bo"}}]
    teams = [None, {"id": "A", "members": "none"}, {"id": 5, "members": members}]
    rosters_df = payloads.extract_rosters(
        payloads.check_team_responses(
            create_responses_df(spark, json.dumps({"teams": teams}))
        )
    )
    assert collect_sorted(flatten_members(rosters_df)) == [
        (2, "5", 0, None, None, None),
        (2, "5", 1, 7, "Bo", None),
    ]


@pytest.mark.parametrize(
    ("bounds", "kept"),
    [((10**12, 2 * 10**12), [2, 3]), ((-5, 10**12), [0, 1, 2, 5]), ((15, 15), [1, 5])],
)
def test_period_filter_uses_numeric_comparison(spark, bounds, kept):
    starts = [
        "-5",
        "15",
        str(10**12),
        str(2 * 10**12),
        "1500000000000x",
        "0000000000015",
    ]
    raw_df = frame(
        spark,
        "time_entries",
        [entry(n, 0, time_start=text) for n, text in enumerate(starts)],
    )
    assert collect_sorted(filter_period(raw_df, *bounds), "entry_pos") == [
        (n,) for n in kept
    ]


@pytest.mark.parametrize(
    "body", ['{"err": "made up"}', '{"data": [{"id": "e1"}', " ", ""]
)
def test_invalid_entries_file_raises_error(spark, tmp_path, body):
    (tmp_path / "entries.json").write_text(body)
    with pytest.raises(ValueError, match="entries.json"):
        saved_files.scan_time_entries(spark, str(tmp_path / "entries.json"), "T1")


def test_saved_entries_are_numbered_by_file_line_and_position(cluster_like, tmp_path):
    for name, lines in {
        "b.json": [["e"], [], ["f", "g"]],
        "a.json": [["a", "b"], ["c", "d"]],
    }.items():
        (tmp_path / name).write_text(
            "\n\n".join(json.dumps({"data": [{"id": i} for i in ids]}) for ids in lines)
        )
    raw_df = saved_files.scan_time_entries(
        cluster_like, str(tmp_path), "T1", lines=True
    )
    assert collect_sorted(raw_df, "entry_pos", "time_id") == list(enumerate("abcdefg"))


def test_saved_tasks_are_numbered_in_file_order_but_smallest_key_takes_precedence(
    spark, tmp_path
):
    def build_task_payload(task_id, project):
        return {"id": task_id, "list": {"name": project}}

    (tmp_path / "1.json").write_text(
        json.dumps(
            {
                "z": build_task_payload("t2", "old"),
                "a": build_task_payload("t1", "old"),
            },
            indent=1,
        )
    )
    later_snapshot = {
        "m": build_task_payload("t1", "merged"),
        "b": build_task_payload("t1", "own"),
        "x": build_task_payload("t1", "merged too"),
    }
    (tmp_path / "2.json").write_text(json.dumps(later_snapshot, indent=1))
    assert collect_sorted(
        saved_files.scan_tasks(spark, str(tmp_path)), "doc_pos", "task_key"
    ) == list(enumerate("zambx"))
    current_df = current_tasks(
        saved_files.scan_tasks(spark, str(tmp_path), by_precedence=True)
    )
    assert collect_sorted(current_df, "task_id", "list_name") == [
        ("t1", "own"),
        ("t2", "old"),
    ]


def create_repeated_body_df(spark, prefix, filler, repeat_count, suffix):
    body = F.concat(
        F.lit(prefix),
        F.repeat(F.lit(filler), (F.col("id") + repeat_count).cast("int")),
        F.lit(suffix),
    )
    return materialize(
        spark.range(1).select(F.lit(200).alias("http_status"), body.alias("body"))
    )


def test_parses_bodies_exceeding_variant_size_limits(spark):
    long_text_df = create_repeated_body_df(
        spark, '{"data": [{"description": "', "x", 21_000_000, '"}]}'
    )
    many_entries_df = create_repeated_body_df(
        spark,
        '{"data": [',
        json.dumps({"description": "x" * 100_000}) + ",",
        1400,
        "{}]}",
    )
    for response_df, expected in [
        (long_text_df, (1, 21_000_000)),
        (many_entries_df, (1401, 140_000_000)),
    ]:
        entries_df = payloads.response_entries(
            payloads.check_entry_responses(response_df)
        )
        assert collect_sorted(
            entries_df.agg(F.count("*"), F.sum(F.length("description")))
        ) == [expected]


def test_large_body_is_flagged_malformed_only_if_not_a_valid_json_object(
    spark, monkeypatch
):
    monkeypatch.setattr(json_values, "VARIANT_BYTES", 5)
    malformed = [
        '{"data": [{}, {}',
        '{"data": [{}]} x',
        '{"data": [{}]},{}',
        '{"data": [{"a": x}, {}]}',
        "[1, 2, 3]",
    ]
    assert set(
        collect_sorted(
            payloads.check_entry_responses(create_responses_df(spark, *malformed)),
            "reason",
        )
    ) == {("malformed",)}
    with pytest.raises(PySparkException, match="well-formed JSON document"):
        payloads.check_entry_responses(
            create_responses_df(spark, '{"data": "no array"}')
        ).collect()
