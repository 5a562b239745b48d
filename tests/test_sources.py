"""Tests for reading and writing text formats. The malformed CSV and JSON data is synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pytest

from furrow.plans.bronze.landed import trade_responses
from furrow.plans.reports.analyst_sql import run_sql
from furrow.sources import landed_csv, responses, text_files
from furrow.sources.tables import literal_table
from tests.support import assert_same_rows, create_df


def create_landed_df(spark, *bodies, status=200):
    rows = [(file_id, status, body) for file_id, body in enumerate(bodies)]
    return create_df(spark, "file_id int, http_status int, body string", rows)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema = "text string, number double, at timestamp_ntz"
    texts = [
        " padded ",
        'a "b", c',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "\\",
        "#x",
        "null",
        "収穫",
    ]
    rows = [
        (text, 0.1 + 0.2, datetime(2024, 3, 31, 2, 30, 0, 123456)) for text in texts
    ]
    text_files.write_csv(
        create_df(spark, schema, [*rows, ("", None, None)]), str(tmp_path)
    )
    result_df = text_files.read_csv(spark, str(tmp_path), schema)
    assert_same_rows(result_df.collect(), [*rows, (None, None, None)])


@pytest.mark.parametrize("task_bytes", ["1k", "128m"])
@pytest.mark.parametrize(
    ("line", "record"),
    [
        (
            '1,5" rim,"line one\nline two",6" rim',
            ("1", '5" rim', "line one\nline two", '6" rim'),
        ),
        ("   ", ("   ", None, None, None)),
        ("1,lone\rreturn,x,y", ("1", "lone\rreturn", "x", "y")),
    ],
)
def test_csv_parsing_is_independent_of_partition_size(
    spark, tmp_path, configure, line, record, task_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": task_bytes})
    (tmp_path / "a.csv").write_bytes(("a,b,c,d\n" + f"{line}\n" * 500).encode())
    df = text_files.read_csv(
        spark, str(tmp_path), "a string, b string, c string, d string"
    )
    assert_same_rows(df.collect(), [record] * 500)


def test_non_multiline_csv_is_split_into_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "a.csv").write_text(
        "n,note\n" + "".join(f'{n},"a ""b"""\n' for n in range(500))
    )
    df = text_files.read_csv(
        spark, str(tmp_path), "n int, note string", multiline=False
    )
    assert df.rdd.getNumPartitions() > 1
    assert_same_rows(df.collect(), [(n, 'a "b"') for n in range(500)])


def test_explicit_schema_maps_columns_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\N{BYTE ORDER MARK}Ref Year;Value (t)\n2020;1.5\nsoon;\n"
    )
    df = text_files.read_csv(
        spark, str(tmp_path), "year int, value double", delimiter=";"
    )
    assert_same_rows(df.collect(), [(2020, 1.5), (None, None)])


def test_csv_schema_is_inferred_when_omitted(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,count\nx,1\ny,\n")
    inferred_df = text_files.read_csv(spark, str(tmp_path))
    assert inferred_df.dtypes == [("name", "string"), ("count", "int")]


def test_single_file_export_overwrites_previous_export(spark, tmp_path):
    text_files.write_json(spark.range(0, 50, 1, 4), str(tmp_path))
    text_files.write_json(spark.range(0, 20, 1, 4), str(tmp_path), single_file=True)
    (output_file,) = tmp_path.glob("*.json")
    assert len(output_file.read_text().splitlines()) == 20


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for target in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            text_files.write_csv(spark.range(1), str(target))
    assert notes.read_text() == "keep me"


def test_landed_csv_parsing_matches_stdlib_csv(spark):
    rng = random.Random(3)

    def random_field():
        return "".join(rng.choices('ab ,"\n\\é', k=rng.randrange(5)))

    bodies, expected = [], []
    for file_id in range(60):
        records = [
            [random_field() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randrange(6))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = rng.choice(["\n", "\r\n", "\n\n"])
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        writer.writerows([["head\ner", "b"], *records])
        bodies.append(rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue())
        expected += [
            (file_id, *[f or None for f in fields + [""] * 3][:4]) for fields in records
        ]
    schema = "a string, b string, c string, d string"
    parsed_df = landed_csv.read_landed_csv(
        create_landed_df(spark, *bodies, None, ""), schema, ["file_id"]
    )
    assert_same_rows(parsed_df.collect(), expected)


def test_invalid_or_missing_landed_fields_are_null(spark):
    files_df = create_landed_df(spark, 'h\n1,2.5,5" pipe,extra\n1992*,n/a\n7\n')
    parsed_df = landed_csv.read_landed_csv(
        files_df, "year int, value double, note string", []
    )
    assert_same_rows(
        parsed_df.collect(), [(1, 2.5, '5" pipe'), (None, None, None), (7, None, None)]
    )


def test_long_landed_fields_are_not_truncated(spark):
    note = 'say "hi",\n' * 40_000
    quoted = '"' + note.replace('"', '""') + '"'
    files_df = create_landed_df(
        spark, f"h\n{quoted}\n", 'h\n"never closed' + "x" * 99_999
    )
    notes_by_file = dict(
        landed_csv.read_landed_csv(files_df, "note string", ["file_id"]).collect()
    )
    assert notes_by_file[0] == note and len(notes_by_file) == 2


def test_schema_inference_uses_all_files_and_maps_columns_by_name(spark):
    files_df = create_landed_df(
        spark, "code,n,x,day\n007,1,1,2020-01-31\n008,,2,\n", "x,n,word\n2.5,3,hay\n"
    )
    types = {
        "code": "bigint",
        "x": "double",
        "n": "bigint",
        "word": "string",
        "day": "date",
    }
    assert landed_csv.infer_landed_types(files_df, list(types)) == types
    df = landed_csv.read_landed_csv_inferred(
        files_df, list(types), [], hints={"code": "string"}
    )
    assert_same_rows(
        df.select("code", "n", "x", "day", "word").collect(),
        [
            ("007", 1, 1.0, date(2020, 1, 31), None),
            ("008", None, 2.0, None, None),
            (None, 3, 2.5, None, "hay"),
        ],
    )


def test_inferred_schema_excludes_unrequested_columns(spark):
    wide_header = ",".join(f"c{i}" for i in range(2000))
    files_df = create_landed_df(
        spark, "n,x\n1,2\n", "N,n.x\nhay,hay\n", f"{wide_header}\nhay\n"
    )
    df = landed_csv.read_landed_csv_inferred(files_df, ["n"], ["file_id"])
    assert df.dtypes == [("file_id", "int"), ("n", "bigint")]
    assert_same_rows(df.collect(), [(0, 1), (1, None), (2, None)])


RESPONSES = [
    (
        '{"data": [{"a": 1}, {"b": 2, "a": "x\\u00fc"}, {}]}',
        "loaded",
        3,
        ["1", "xü", None],
    ),
    ('\n{"data": [5, {"a": 7}, null, "text", [{"a": 1}]]}\n', "loaded", 5, ["7"]),
    (
        '{"data": [{"a": 1, "a": 2}, {"A": 3}], "rejected": "no"}',
        "loaded",
        2,
        ["2", None],
    ),
    ('{"data": ["{oops", {"a": "{kept"}]}', "loaded", 2, ["{kept"]),
    (r'{"data": ["{\"a\": 5}", "\u007b\"a\": 5}", ""]}', "loaded", 3, []),
    ('{"data": []}', "empty", 0, []),
    ('{"data": null}', "empty", 0, []),
    ('{"data": {"a": 1}}', "empty", 0, []),
    ('{"data": "[1]"}', "empty", 0, []),
    ('{"Data": [{"a": 1}]}', "empty", 0, []),
    ('{"data": [{"a": 1}, {"a"', "corrupt", 0, []),
    ('{"data": [{"a": 1}', "corrupt", 0, []),
    ('{"data": [{"a": 1}]} and more', "corrupt", 0, []),
    ('{"data": [{"a": 1}]}]}', "corrupt", 0, []),
    ('{"data": [{"a": 1}]}],"closed":true} junk', "corrupt", 0, []),
    ('{"data": [{"a": 1}]}],"more":[1', "corrupt", 0, []),
    ('{"data": [{"a": 1}]}, {"data": []}', "corrupt", 0, []),
    ("{'data': [{'a': 1}]}", "corrupt", 0, []),
    ('{"data": [{"a": NaN}]}', "corrupt", 0, []),
    ('[{"data": [{"a": 1}]}]', "corrupt", 0, []),
    ("<html>", "corrupt", 0, []),
    ("", "corrupt", 0, []),
    (None, "corrupt", 0, []),
]


def test_only_valid_responses_produce_records(spark):
    files_df = create_landed_df(spark, *(case[0] for case in RESPONSES))
    assert_same_rows(
        responses.explode_responses(
            files_df, "data", "a string", ["file_id"]
        ).collect(),
        [
            (file_id, value)
            for file_id, case in enumerate(RESPONSES)
            for value in case[3]
        ],
    )
    assert_same_rows(
        responses.classify_responses(files_df, "data", ["file_id"]).collect(),
        [(file_id, *case[1:3]) for file_id, case in enumerate(RESPONSES)],
    )


def test_integral_json_numbers_are_normalized_and_strings_are_preserved(spark):
    periods = {
        "2022": "2022",
        "2020.0": "2020",
        "2.022E3": "2022",
        '"2022.0"': "2022.0",
    }
    periods |= {"20.5": "20.5", '" 7 "': " 7 ", '""': "", "null": None}
    files_df = create_landed_df(
        spark, *(f'{{"data": [{{"period": {period}}}]}}' for period in periods)
    )
    records_df = trade_responses(files_df.selectExpr("*", "'trade' AS feed"))
    assert_same_rows(
        records_df.select("file_id", "period").collect(), enumerate(periods.values())
    )


@pytest.mark.parametrize("status", [500, None])
def test_failed_request_is_skipped_regardless_of_body(spark, status):
    files_df = create_landed_df(spark, RESPONSES[0][0], status=status)
    assert responses.explode_responses(files_df, "data", "a string", []).isEmpty()
    assert_same_rows(
        responses.classify_responses(files_df, "data", []).collect(), [("failed", 0)]
    )


@pytest.mark.parametrize("rows", [[], [("a", None)], [("a", 1), (None, 2**40)]])
def test_literal_table(spark, rows):
    df = literal_table(spark, rows, "name string, n bigint")
    assert df.dtypes == [("name", "string"), ("n", "bigint")]
    assert_same_rows(df.collect(), rows)


def test_analyst_sql_preserves_row_order_and_leaves_no_temp_views(spark):
    sql = "WITH big AS (SELECT id FROM t WHERE id > 1) SELECT id, '{x}' FROM big ORDER BY id DESC;"
    result_df = run_sql(spark, sql, t=spark.range(5))
    assert [tuple(row) for row in result_df.collect()] == [
        (4, "{x}"),
        (3, "{x}"),
        (2, "{x}"),
    ]
    assert not spark.catalog.tableExists("t")
