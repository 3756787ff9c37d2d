"""Tests for writing, normalising and reading WARC files. All pages and corrupt files are synthetic."""

import gzip
import json
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import make_df, sort_rows, collect_sorted
from windsift.llm.warc import normalise, read_index, read_records, write_pages
from windsift.llm.warc_format import format_record

PAGES_SCHEMA = "page_id bigint, url string, html string"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n over: two\r\ncontent-length: 4\r\n\r\na: b\r\n\r\n",
    format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "urn:big"},
        bytes(range(256)) * 9000,
    ),
    format_record({"WARC-Type": "metadata"}, b""),
]


def members(path):
    data, decompressed = path.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        decompressed.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return decompressed


def round_trip(spark, pages_df, base_dir, **options):
    num_written = write_pages(pages_df, f"{base_dir}/whole", **options)
    assert normalise(spark, f"{base_dir}/whole", f"{base_dir}/split") == num_written
    return read_records(read_index(spark, f"{base_dir}/split"))


def test_edge_case_pages_round_trip_as_responses_and_revisits(
    spark, tmp_path, either_join
):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        random_text(400_000),
        *["<p>copy</p>"] * 20,
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: revisit",
        "http://example.org/é?x=1",
    ]
    rows = [(i, urls[i % 4], html) for i, html in enumerate(htmls)]
    rows += [
        (None, None, "one"),
        (None, None, "nameless"),
        *[(-7, "http://example.org/", "twice")] * 2,
    ]

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (
                row[0]
                for row in rows
                if (row[2] or "") == (html or "") and row[0] is not None
            ),
            default=None,
        )
        record_fields = (
            ("response", None, payload)
            if page_id == canonical_id
            else ("revisit", canonical_id, None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *record_fields,
            )
        )

    result = round_trip(
        spark,
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows)),
        tmp_path / "a b",
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert collect_sorted(result, *columns) == sort_rows(expected)
    assert {len(members(path)) for path in tmp_path.glob("*/whole/*.warc.gz")} == {1}
    assert sum(
        len(members(path)) for path in tmp_path.glob("*/split/*.warc.gz")
    ) == len(rows)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abé"), (4, "u", "abé")],
    )
    result = round_trip(spark, pages_df, tmp_path, min_revisit_bytes=4)
    assert collect_sorted(result, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]
    with pytest.raises(FileExistsError):
        write_pages(pages_df, f"{tmp_path}/whole")


def test_third_party_records_are_preserved_and_support_random_access(spark, tmp_path):
    stream = b"".join(THIRD_PARTY_RECORDS)
    source = tmp_path / "in"
    target = tmp_path / "out"
    source.mkdir()
    (source / "whole.warc.gz").write_bytes(gzip.compress(stream))
    assert normalise(spark, str(source), str(target)) == 3
    (source / "cut.warc.gz").write_bytes(
        gzip.compress(stream[:30]) + gzip.compress(stream[30:])
    )
    assert normalise(spark, str(source), str(target)) == 3

    for name in ("whole.warc.gz", "cut.warc.gz"):
        data, index = (target / name).read_bytes(), map(
            json.loads, (target / f"{name}.idx").read_text().splitlines()
        )
        assert [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in index
        ] == THIRD_PARTY_RECORDS
        assert members(target / name) == THIRD_PARTY_RECORDS
    warcinfo_df = read_index(spark, str(target)).filter("record_type = 'warcinfo'")
    assert collect_sorted(read_records(warcinfo_df), "payload") == [(b"a: b",)] * 2


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(THIRD_PARTY_RECORDS[1])[:-20],
        gzip.compress(THIRD_PARTY_RECORDS[1][:500]),
        gzip.compress(b"<html>"),
    ],
    ids=["short file", "short record", "no record"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, content
):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="bad.warc.gz is damaged"):
        normalise(spark, str(tmp_path), f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/*"))


def test_empty_input(spark, tmp_path):
    assert (
        collect_dicts(round_trip(spark, make_df(spark, PAGES_SCHEMA, []), tmp_path))
        == []
    )
