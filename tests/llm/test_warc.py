"""Tests for WARC reading and writing. All archives here, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import os
from pathlib import Path

import pytest

from farelake.llm import warc
from farelake.llm.page_archives import records_to_pages, write_archives
from farelake.llm.queries import archived_pages
from farelake.runtime.frames import create_small_df
from tests.llm.corpora import collect_by_id, prose, read_column, add_conflicting_columns

BLOCKS = [
    b"one",
    b"",
    b"\r\n\r\nWARC/1.0\r\nContent-Length: 9\r\n\r\n",
    os.urandom(3 << 20),
    b"z",
]
RECORDS = [
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:%d>\r\nNote: folded\r\n  line\r\n"
    b"CONTENT-LENGTH: %d\r\n\r\n%s\r\n\r\n" % (record_id, len(block), block)
    for record_id, block in enumerate(BLOCKS)
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def normalize(spark, base_dir, files):
    for name, content in files.items():
        (base_dir / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / "in" / name).write_bytes(content)
    sources_df = warc.list_archives(spark, str(base_dir / "in"))
    results = warc.normalize_archives(
        sources_df.union(sources_df), str(base_dir / "out")
    ).collect()
    return {row.source.partition("/in/")[2]: row for row in results}


def round_trip(spark, base_dir, rows, **options):
    pages_df = add_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )
    archives_df = write_archives(
        pages_df.coalesce(2), str(base_dir / "streams"), **options
    )
    warc.normalize_archives(archives_df, str(base_dir / "indexed"))
    records_df = warc.read_records(warc.read_index(spark, str(base_dir / "indexed")))
    return collect_by_id(records_to_pages(records_df), "page_id")


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    single_member_gzip = gzip.compress(b"".join(RECORDS))
    (result,) = normalize(spark, tmp_path, {"a.warc.gz": single_member_gzip}).values()
    archive_bytes = Path(result.archive.removeprefix("file:")).read_bytes()
    assert (result.records, result.bytes, result.error) == (5, len(archive_bytes), None)
    index_df = warc.read_index(spark, str(tmp_path / "out"))
    members = [
        archive_bytes[row.offset :][: row.length]
        for row in index_df.orderBy("offset").collect()
    ]
    assert (
        b"".join(members) == archive_bytes
        and [*map(gzip.decompress, members)] == RECORDS
    )

    (record,) = warc.read_records(index_df.filter("record_id = '<urn:2>'")).collect()
    assert (record.block, record.fields["note"]) == (BLOCKS[2], "folded line")


def test_normalization_is_idempotent(spark, tmp_path):
    def normalize_and_read_output():
        normalize(spark, tmp_path, {"a.warc.gz": gzip.compress(b"".join(RECORDS[:3]))})
        return {file.name: file.read_bytes() for file in (tmp_path / "out").iterdir()}

    first_output = normalize_and_read_output()
    assert len(first_output) == 2 and normalize_and_read_output() == first_output


def test_handles_uncompressed_multi_member_empty_and_corrupt_archives(spark, tmp_path):
    archive_bytes = b"".join(RECORDS)
    files = {
        "plain 100%.warc": archive_bytes,
        "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
        "other/members.warc.gz": gzip.compress(b""),
        "cut.warc.gz": gzip.compress(archive_bytes)[:100_000],
        "short.warc": archive_bytes[:-6],
        "garbage.warc.gz": gzip.compress(RECORDS[0] + b"not a record\r\n" + RECORDS[1]),
    }
    results = normalize(spark, tmp_path, files)
    actual = [(results[name].records, results[name].error is None) for name in files]
    assert actual == [
        (5, True),
        (5, True),
        (0, True),
        (3, False),
        (4, False),
        (1, False),
    ]
    assert (
        warc.read_records(warc.read_index(spark, str(tmp_path / "out"))).count() == 18
    )


def test_archive_report_includes_digest_for_every_page(spark, usual_data):
    pages = read_column(usual_data, "pages", "html")
    max_id_by_html = {html: page_id for page_id, html in sorted(pages.items())}
    actual = collect_by_id(archived_pages(spark, usual_data), "page_id")
    assert set(actual) == set(pages)
    for page_id, html in pages.items():
        type_and_ref = (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        assert actual[page_id][1:] == (
            len(html.encode()),
            digest(html.encode()),
            *type_and_ref,
        )


@pytest.mark.parametrize(("least", "empty_refers_to"), [(0, 5), (2, None)])
def test_duplicate_payloads_refer_to_max_page_id(
    spark, tmp_path, least, empty_refers_to
):
    long_text = prose(1, 300_000)
    rows = [(-1, "http://a/\r\nX: y", "é"), (9, None, "é"), (3, "", "é"), (3, "", "é")]
    rows += [
        (4, "u", None),
        (5, "u", ""),
        (6, "u", long_text),
        (7, "u", "\r\n\r\n"),
        (None, "u", "é"),
    ]
    actual = round_trip(spark, tmp_path, rows, min_revisit_bytes=least, archive_bytes=1)
    assert {
        page_id: (row.refers_to, row.payload_bytes) for page_id, row in actual.items()
    } == {
        -1: (9, 2),
        3: (9, 2),
        4: (empty_refers_to, 0),
        5: (None, 0),
        6: (None, len(long_text.encode())),
        7: (None, 4),
        9: (None, 2),
    }
    assert actual[6].payload == long_text.encode() and actual[
        3
    ].payload_digest == digest("é".encode())
    assert actual[-1].url == "http://a/%0D%0AX:%20y"


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == {}


def test_failed_write_leaves_only_original_file(tmp_path):
    target = tmp_path / "crawl.warc"
    with warc.new_file(target.as_uri()) as file:
        file.write(RECORDS[0])
    with pytest.raises(OSError, match="disk full"), warc.new_file(
        target.as_uri()
    ) as file:
        file.write(RECORDS[3])
        raise OSError("disk full")
    assert list(tmp_path.iterdir()) == [target] and target.read_bytes() == RECORDS[0]
