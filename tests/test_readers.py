"""Tests for the validating readers. All input lines, including malformed ones, are synthetic."""

import gzip

import pytest

from starweave.operators.stats import get_latest_ratings
from starweave.sources import layouts, readers
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df,
    session_settings,
    collect_stage_metrics,
    collect_tuples,
    write_lines,
)

HEADER = "user_id,business_id,stars"


def checked(spark, layout, lines):
    validated_df = layout.check(
        make_df(spark, [(line,) for line in lines], "line string")
    )
    results = collect_tuples(
        validated_df.select("line", "status", *layout.schema.names)
    )
    return {result[0]: result[1:] for result in results}


def test_rating_lines_are_split_verbatim_and_stars_must_be_finite_decimals(spark):
    accepted = {
        "u,b,4": ("u", "b", 4.0),
        " u ,B, 4.5 ": (" u ", "B", 4.5),
        '"u","b",-1': ('"u"', '"b"', -1.0),
        "u,b,3,5": ("u", "b", 3.0),
        "u,b,+.5e1": ("u", "b", 5.0),
        "u,b,4." + ",x" * 30_000: ("u", "b", 4.0),
    }
    bad_stars = [
        "",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "4d",
        "0x4",
        "4 stars",
        '"4"',
        "４",
        "4 ",
    ]
    excluded = {f"u,b,{stars}": "bad_stars" for stars in bad_stars}
    excluded |= {"u,b": "bad_stars", HEADER: "header", f"{HEADER},": "bad_stars"}
    excluded |= dict.fromkeys(["", "u", ",b,4", "u,,4", "u;b;4"], "missing_id")
    expected = {line: ("accepted", *fields) for line, fields in accepted.items()}
    expected |= {line: (status, None, None, None) for line, status in excluded.items()}
    assert checked(spark, layouts.RATINGS, expected) == expected


def test_json_line_must_be_exactly_one_well_formed_object(spark):
    valid = '{"user_id":"u"}'
    accepted = [
        valid,
        f"  {valid}  ",
        '{"user_id":"\\u0075"}',
        '{"reply":{"user_id":"x","a":1,"a":2},"stars":1e999,"user_id":"u"}',
        '{"user_id":"x","user_id":"u"}',
    ]
    malformed = [
        "",
        "null",
        "[]",
        f"[{valid}]",
        valid[:-1],
        f"{valid} x",
        f"{valid},{valid}",
        valid * 2,
    ]
    malformed += [
        f"{valid}]",
        f'{valid},{{"_seal":1}}]',
        "{'user_id':'u'}",
        '{"user_id":"u",}',
    ]
    malformed += ['{"user_id":"u","stars":NaN}', '{"user_id":"u","text":"cut']
    missing_id = ["{}", '{"USER_ID":"u"}', '{"reply":{"user_id":"u"}}']
    missing_id += [
        f'{{"user_id":{value}}}' for value in ("null", '""', "7", "true", '["u"]')
    ]
    expected = dict.fromkeys(accepted, ("accepted", "u"))
    expected |= dict.fromkeys(malformed, ("malformed_json", None))
    expected |= dict.fromkeys(missing_id, ("missing_id", None))
    assert checked(spark, layouts.REVIEWS, expected) == expected


def test_review_counts_must_be_64_bit_integers(spark):
    max_int64 = 2**63 - 1
    valid_counts = {"12": 12, "12.0": 12, '"12"': 12, "1.2e1": 12, "0": 0, '"-0.0"': 0}
    valid_counts[str(max_int64)] = max_int64
    invalid_counts = [
        "12.5",
        '"1e-999999999"',
        '"1e999999999"',
        str(max_int64 + 1),
        "null",
        '"n/a"',
        "true",
    ]

    def make_line(count):
        return f'{{"business_id":"b","stars":"3.5","review_count":{count}}}'

    expected = {
        make_line(text): ("accepted", "b", 3.5, count)
        for text, count in valid_counts.items()
    }
    expected |= {
        make_line(text): ("bad_review_count", None, None, None)
        for text in invalid_counts
    }
    assert checked(spark, layouts.BUSINESSES, expected) == expected


def test_requests_require_two_fields_and_allow_either_header(spark, tmp_path):
    path = write_lines(
        tmp_path / "in.csv", ["u,b", HEADER, "u,b,junk", "user_id,business_id", "u"]
    )
    assert collect_tuples(readers.read_pairs(spark, path).drop("request_id")) == [
        ("u", "b"),
        ("u", "b"),
    ]


def test_deduplication_keeps_last_valid_line_per_id(spark, tmp_path):
    lines = [
        f'{{"user_id":"u","average_stars":{stars}}}' for stars in ("5", "2", '"NaN"')
    ]
    path = write_lines(tmp_path / "in.json", lines)
    assert collect_tuples(readers.read_users(spark, path)) == [("u", 2.0)]


def test_rating_ids_follow_line_order_across_splits_files_and_compression(
    spark, tmp_path
):
    lines = [f"u,b,{n}" for n in range(900)]
    write_lines(tmp_path / "a.csv", lines[:20])
    write_lines(tmp_path / "b.csv", [f"{line}\r" for line in lines[20:800]])
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress("\n".join(lines[800:]).encode()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        ratings = readers.read_ratings(spark, str(tmp_path))
    assert collect_tuples(ratings.orderBy("rating_id").select("stars")) == [
        (n,) for n in range(900)
    ]
    assert dict(ratings.dtypes)["rating_id"] == "bigint"
    assert "SortAggregate" not in get_final_plan(get_latest_ratings(ratings))


def test_rejected_lines_are_quarantined_and_logged_with_reason(spark, tmp_path, caplog):
    caplog.set_level("INFO", "starweave")
    path = write_lines(tmp_path / "in.csv", [HEADER, "u,b,4", "u,b,?", "u,b,?", ",b,4"])
    quarantine_path = str(tmp_path / "rejected")
    assert readers.read_ratings(spark, path, quarantine_path).count() == 1
    assert_same_rows(
        spark.read.parquet(quarantine_path).select("line", "reason"),
        [("u,b,?", "bad_stars"), ("u,b,?", "bad_stars"), (",b,4", "missing_id")],
    )
    assert "{'bad_stars': 2, 'missing_id': 1}" in caplog.text


@pytest.mark.parametrize(
    "reader",
    [
        readers.read_ratings,
        readers.read_pairs,
        readers.read_businesses,
        readers.read_users,
        readers.read_reviews,
    ],
)
def test_strict_mode_error_includes_rejected_line(spark, tmp_path, reader):
    with pytest.raises(readers.RejectedLineError, match="nonsense"):
        reader(spark, write_lines(tmp_path / "in.txt", ["nonsense"]), strict=True)


def test_strict_mode_allows_headers(spark, tmp_path):
    path = write_lines(tmp_path / "in.csv", ["u,b,4", HEADER])
    assert readers.read_ratings(spark, path, strict=True).count() == 1


def test_quarantine_path_must_not_overlap_input(spark, tmp_path):
    path = write_lines(tmp_path / "part-0.csv", ["u,b,4"])
    with pytest.raises(ValueError, match="overlaps"):
        readers.read_ratings(spark, path, quarantine=str(tmp_path))
    assert (tmp_path / "part-0.csv").exists()


def test_single_split_is_counted_and_numbered_in_one_stage(spark, tmp_path, caplog):
    caplog.set_level("INFO", "starweave")
    path = write_lines(tmp_path / "in.csv", ["u,b,4", "u,b,?"])
    _, stages = collect_stage_metrics(spark, lambda: readers.read_ratings(spark, path))
    assert len(stages) == 1 and "{'bad_stars': 1}" in caplog.text


def test_many_splits_are_ordered_without_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(readers, "FEW_SPLITS", 3)
    for file_index in range(12):
        write_lines(
            tmp_path / f"{file_index:02d}.csv",
            [f"u,b,{file_index}"] * (1 + file_index % 5),
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ratings = readers.read_ratings(spark, str(tmp_path))
        assert "Broadcast" not in get_final_plan(ratings)
    ids, stars = zip(*sorted(collect_tuples(ratings["rating_id", "stars"])))
    assert list(stars) == sorted(stars) and len(set(ids)) == len(ids) == 33
