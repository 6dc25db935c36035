"""Tests for WARC round trips and the fixity audit. Pages are synthetic and corruption is deliberate."""

import gzip
import hashlib
import io
import shutil
import tracemalloc
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tonelake.llm import fixity
from tonelake.llm.fixity import MerkleTree, audit
from tonelake.llm.warc import read_archive, scan_records, write_archive

CAPTURED_AT = datetime(2025, 3, 1, 12, tzinfo=UTC)


def make_pages_df(spark, rows):
    df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(2)
    return df.selectExpr(
        "*", *(f"0 as `{name}`" for name in [*CONFLICTING_COLUMNS, "text"])
    )


def read_warc_records(path) -> list:
    return list(scan_records(io.BytesIO(path.read_bytes())))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "the archive"
    rows = [(n, f"http://example.com/{n}", generate_text(n, 300)) for n in range(800)]
    write_archive(
        make_pages_df(spark, rows), str(archive_dir), CAPTURED_AT, file_bytes=200_000
    )
    return archive_dir


@pytest.fixture(scope="module")
def tree(spark, archive) -> MerkleTree:
    return MerkleTree.build(spark, str(archive), str(archive.with_name("tree")))


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [(n, text and "http://é.example/", text) for n, text in edge_case_rows()]
    nested_record = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    archive_dir = str(tmp_path / "new")
    write_archive(
        make_pages_df(spark, [*rows, (1, "http://a/\r\nPage-ID: 2", nested_record)]),
        archive_dir,
        CAPTURED_AT,
    )
    actual = collect_sorted_tuples(
        read_archive(spark, archive_dir).filter("is_intact"), "page_id", "url", "block"
    )
    expected = [(n, url or None, (html or "").encode()) for n, url, html in rows]
    assert actual == sort_rows(
        [*expected, (1, "http://a/%0D%0APage-ID:%202", nested_record.encode())]
    )
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, rows), archive_dir, CAPTURED_AT)


def test_files_are_standard_gzip_with_required_warc_headers(archive):
    files = sorted(archive.glob("*.warc.gz"))
    assert (
        len(files) >= 4 and sum(len(read_warc_records(file)) for file in files) == 800
    )
    assert gzip.decompress(files[0].read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\n"
    )
    headers = read_warc_records(files[0])[0].fields
    assert headers["warc-date"] == "2025-03-01T12:00:00Z" and headers[
        "warc-record-id"
    ].startswith("<urn:uuid:")


@settings(deadline=None)
@given(
    st.integers(0, 30_000),
    st.integers(0, 20_000),
    st.sampled_from([b"", b"\0" * 9_000, b"\x1f\x8b\x08" * 3]),
)
def test_scan_covers_every_byte_and_recovers_uncorrupted_records(
    archive, pos, n_deleted, inserted
):
    original = min(archive.glob("*.warc.gz")).read_bytes()[:60_000]
    corrupted = original[:pos] + inserted + original[pos + n_deleted :]
    records = list(scan_records(io.BytesIO(corrupted)))
    segments = [corrupted[record.offset :][: record.length] for record in records]
    assert b"".join(segments) == corrupted
    assert [record.digest for record in records] == [
        hashlib.sha256(segment).digest() for segment in segments
    ]
    unaffected = (
        r
        for r in scan_records(io.BytesIO(original))
        if not pos - r.length < r.offset < pos + n_deleted
    )
    assert {r.digest for r in unaffected if r.is_intact} <= {
        r.digest for r in records if r.is_intact
    }


def test_whole_file_gzip_scans_as_one_corrupt_record_with_bounded_memory():
    record_template = b"WARC/1.1\r\nContent-Length: 400\r\n\r\n%0400d\r\n\r\n"
    compressed = gzip.compress(
        b"".join(record_template % number for number in range(100_000)), 1
    )
    tracemalloc.start()
    try:
        records = list(scan_records(io.BytesIO(compressed)))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [(record.length, record.is_intact) for record in records] == [
        (len(compressed), False)
    ]
    assert peak_bytes < 8 << 20


def test_audit_compares_only_root_hash_for_identical_replicas(
    spark, tmp_path, archive, tree, monkeypatch
):
    shutil.copytree(archive, tmp_path / "copy")
    replica_tree = MerkleTree.build(
        spark, str(tmp_path / "copy"), str(tmp_path / "tree")
    )
    levels = []
    original_mismatches = fixity._mismatches
    monkeypatch.setattr(
        fixity,
        "_mismatches",
        lambda *args: levels.append(args[2]) or original_mismatches(*args),
    )
    assert audit(tree, replica_tree).isEmpty() and replica_tree.root() == tree.root()
    assert levels == [fixity.ROOT]


def test_audit_matches_brute_force_record_comparison(spark, tmp_path, archive, tree):
    replica_dir = shutil.copytree(archive, tmp_path / "copy")
    bit_flipped, truncated, missing, mtime_changed = sorted(
        replica_dir.glob("*.warc.gz")
    )[:4]
    target_record = read_warc_records(bit_flipped)[100]
    content = bytearray(bit_flipped.read_bytes())
    content[target_record.offset + 300] ^= 1
    bit_flipped.write_bytes(content)
    truncated.write_bytes(truncated.read_bytes()[:-1_500])
    missing.rename(replica_dir / "renamed.warc.gz")
    mtime_changed.write_bytes(
        mtime_changed.read_bytes()[:4] + b"time" + mtime_changed.read_bytes()[8:]
    )

    replica_tree = MerkleTree.build(spark, str(replica_dir), str(tmp_path / "tree"))
    findings = collect_sorted_tuples(
        audit(tree, replica_tree),
        "file",
        "offset",
        "page_id",
        "left_state",
        "right_state",
    )
    left, right = (
        {
            (file.name, r.offset, r.digest)
            for file in directory.glob("*.warc.gz")
            for r in read_warc_records(file)
        }
        for directory in (archive, replica_dir)
    )
    assert {row[:2] for row in findings} == {
        record_key[:2] for record_key in left ^ right
    }
    assert [row for row in findings if row[0] == bit_flipped.name] == [
        (
            bit_flipped.name,
            target_record.offset,
            target_record.page_id,
            "intact",
            "damaged",
        )
    ]
    assert {row[3:] for row in findings if row[0] == missing.name} == {
        ("intact", "absent")
    }
    assert {row[3:] for row in findings if row[0] == mtime_changed.name} == {
        ("intact", "intact")
    }
    assert set(
        collect_sorted_tuples(
            audit(replica_tree, replica_tree), "left_state", "right_state"
        )
    ) == {("damaged", "damaged")}


def test_empty_input(spark, tmp_path):
    assert write_archive(
        make_pages_df(spark, []), str(tmp_path / "none"), CAPTURED_AT
    ).isEmpty()
    empty_tree = MerkleTree.build(spark, str(tmp_path / "none"), str(tmp_path / "tree"))
    assert len(empty_tree.root()) == 64 and audit(empty_tree, empty_tree).isEmpty()
