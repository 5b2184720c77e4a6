"""Test WARC round trips and decompression of individual frames using only Zstandard."""

import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from faultlake.errors import SettingsError
from faultlake.llm import queries
from faultlake.llm.corpus import read_corpus_table
from faultlake.llm.statements import ARCHIVED_PAGES_SQL
from faultlake.llm.warc import (
    WarcWriteOptions,
    summarize_payloads,
    read_warc,
    write_warc,
)
from tests.llm.support import (
    assert_leading_columns_match_sql,
    generate_text,
    write_tables,
)
from tests.support import make_df

PAGES_DDL = "page_id bigint, url string, html string"


def test_each_record_decompresses_independently_with_embedded_dictionary(
    spark, sample_dir, tmp_path
):
    pages_df = read_corpus_table(spark, sample_dir, "pages")
    index_df = write_warc(
        pages_df, str(tmp_path), WarcWriteOptions(archive_bytes=100_000)
    )
    entries = index_df.join(pages_df, "page_id").collect()
    size_with_dict = 0
    size_without_dict = 0
    for entry in entries:
        archive = (tmp_path / entry.archive).read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        frame = archive[entry.offset : entry.offset + entry.length]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(f"\r\n\r\n{entry.html}\r\n\r\n".encode())
        size_with_dict = size_with_dict + len(frame)
        size_without_dict = size_without_dict + len(zstandard.compress(record))
    assert (
        len(entries) == pages_df.count()
        and len({entry.archive for entry in entries}) > 1
    )
    assert size_with_dict < 0.8 * size_without_dict


def test_revisit_records_match_sql(either_spark, tmp_path):
    # Synthetic payloads around the size threshold; one of them mimics a record boundary.
    payloads = [
        "é" * 500,
        "x" * 999,
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n" * 99,
        generate_text(1, 200_000),
    ]
    rows = [(i, f"https://example.org/{i}", payloads[i % 6]) for i in range(-2, 20)]
    data_dir = write_tables(tmp_path, pages=make_df(either_spark, rows, PAGES_DDL))
    assert_leading_columns_match_sql(
        queries.archived_pages(either_spark, data_dir), ARCHIVED_PAGES_SQL, data_dir
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    page = generate_text(1, 300)
    output_dir = str(tmp_path / "two wörds 5%")
    rows = [
        (None, None, page),
        (1, "a b\r\nWARC-Type: x", page),
        (2, "é", page),
        (2, "é", page),
    ]
    write_warc(
        make_df(spark, rows, PAGES_DDL).selectExpr("*", "1 AS payload", "2 AS digest"),
        output_dir,
    )
    records_df = read_warc(spark, output_dir)
    assert [
        row[1:4] + (row.payload,) for row in records_df.sort("page_id").collect()
    ] == [
        ("revisit", None, "about:blank", b""),
        ("revisit", 1, "a%20b%0D%0AWARC-Type:%20x", b""),
        *[("response", 2, "é", page.encode())] * 2,
    ]
    summary = summarize_payloads(records_df).sort("page_id").collect()
    assert [(row.payload_bytes, row.refers_to) for row in summary] == [
        (len(page), refers_to) for refers_to in (2, 2, None, None)
    ]


def test_empty_input_produces_no_archived_pages(spark, tmp_path):
    data_dir = write_tables(tmp_path, pages=make_df(spark, [], PAGES_DDL))
    assert queries.archived_pages(spark, data_dir).isEmpty()


def test_rejects_non_empty_output_dir_and_truncated_archive(spark, tmp_path):
    pages_df = make_df(spark, [(1, "https://example.org", generate_text(1))], PAGES_DDL)
    archive_path = tmp_path / write_warc(pages_df, str(tmp_path)).first().archive
    with pytest.raises(SettingsError):
        write_warc(pages_df, str(tmp_path))
    archive_path.write_bytes(archive_path.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends in the middle"):
        read_warc(spark, str(tmp_path)).collect()
