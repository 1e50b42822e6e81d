"""Archives and token ids: exact round trips, and errors on damaged input."""

import base64
import gzip
import hashlib
import io
import struct

import pytest
import sentencepiece
import zstandard
from sentencepiece import sentencepiece_model_pb2

from sparestock.llm.sentencepiece_codec import Codec, check_parity, PARITY_TEXTS, decode_texts, encode_texts, read_model, round_trip
from sparestock.llm.warc import ArchiveError, mark_revisits, page_of, parse_record, read_archives, read_frames, record_block, write_archives

PAGES = [(3, "u3", "same é"), (1, "u1", "same é"), (2, "u 2\r\nX: y", None), (4, None, ""), (5, "u5", "<p>\r\n\r\n" * 9), (1, "u1", "same é"), (None, "u", "same é")]


def archived(spark, pages, folder, least=0):
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = write_archives(mark_revisits(table, least), folder)
    return read_archives(archives, folder)


def test_pages_come_back_from_archives(spark, tmp_path):
    rows = archived(spark, PAGES, f"file://{tmp_path}/a").collect()
    assert len(rows) == len(PAGES)
    first = {"same é": 1, "": 2, PAGES[4][2]: 5}
    html = {page: text or "" for page, _, text in PAGES}
    for row in rows:
        text = html[row.page_id]
        assert row.payload_bytes == len(text.encode())
        assert row.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        is_first = row.page_id == first[text]
        assert (row.record_type, row.refers_to) == (("response", None) if is_first else ("revisit", first[text]))
        assert row.html == (text if is_first else None)


def test_short_pages_are_all_stored(spark, tmp_path):
    rows = archived(spark, PAGES, f"file://{tmp_path}/a", least=8).collect()
    assert {row.record_type for row in rows} == {"response"}


def test_many_pages_share_a_dictionary(spark, tmp_path):
    pages = [(i, f"u{i}", f"<html><title>page {i}</title>{'<p>words and more words</p>' * (i % 7)}</html>") for i in range(3000)]
    rows = archived(spark, pages, f"file://{tmp_path}/a").where("record_type = 'response'").collect()
    assert sorted((r.page_id, r.url, r.html) for r in rows) == sorted(pages)
    for archive in (tmp_path / "a").glob("*.zst"):
        data = archive.read_bytes()
        assert struct.unpack("<I", data[:4])[0] == 0x184D2A5D
        assert all(frame.startswith(b"WARC/1.1\r\n") for frame in read_frames(io.BytesIO(data)))


def test_no_pages(spark, tmp_path):
    assert archived(spark, [], f"file://{tmp_path}/a").collect() == []


def test_damaged_archives_are_errors(spark, tmp_path):
    archived(spark, PAGES[:1], f"file://{tmp_path}/a").collect()
    data = next((tmp_path / "a").glob("*.zst")).read_bytes()
    assert len(list(read_frames(io.BytesIO(data)))) == 1
    for broken in (data[:-5], data[:6], data + b"junk", data[:-20] + b"x" * 20):
        with pytest.raises(ArchiveError):
            [parse_record(frame) for frame in read_frames(io.BytesIO(broken))]


def test_archives_of_other_writers(spark, tmp_path):
    """Records made up for the test, as crawlers write them: other ids, other types, chunks, packed and Latin-1 bodies."""

    def record(kind, number, block, **more):
        headers = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{number:032x}>", "WARC-Date": "2020-01-01T00:00:00Z"}
        return record_block(headers | {name.replace("_", "-"): value for name, value in more.items()}, block)

    sha1 = lambda data: f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"
    chunked = b"3\r\nabc\r\n2;x=y\r\nde\r\n0\r\n\r\n"
    packed = gzip.compress(b"unpacked")
    records = [
        record("warcinfo", 1, b"software: none\r\n"),
        record("request", 2, b"GET / HTTP/1.1\r\n\r\n"),
        record("response", 3, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked, WARC_Payload_Digest=sha1(b"abcde")),
        record("response", 4, b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n" + packed, WARC_Payload_Digest=sha1(packed)),
        record("response", 5, b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n\xe9t\xe9"),
        record("response", 6, b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\ncut", WARC_Truncated="length"),
        record("revisit", 7, b"", WARC_Refers_To=f"<urn:uuid:{3:032x}>"),
    ]
    dictionary = zstandard.ZstdCompressionDict(b"HTTP/1.1 200 OK\r\n" * 20)
    unsized = zstandard.ZstdCompressor(write_content_size=False).compress(dictionary.as_bytes())
    frames = [zstandard.ZstdCompressor(dict_data=dictionary).compress(one) for one in records]
    (tmp_path / "other.warc.zst").write_bytes(struct.pack("<II", 0x184D2A5D, len(unsized)) + unsized + b"".join(frames))
    archives = spark.createDataFrame([("other.warc.zst",)], "archive string")
    rows = read_archives(archives, f"file://{tmp_path}", need_digests=False).orderBy("record_id").collect()
    assert [r.record_type for r in rows] == ["warcinfo", "request", *["response"] * 4, "revisit"]
    assert [r.html for r in rows] == [None, None, "abcde", "unpacked", "été", "cut", None]
    assert {r.page_id for r in rows} == {None} and rows[6].refers_to_record == rows[2].record_id
    wrong = record("response", 8, b"HTTP/1.1 200 OK\r\n\r\nbody", WARC_Payload_Digest=sha1(b"other"))
    with pytest.raises(ArchiveError):
        page_of(*parse_record(wrong), need_digests=False)


def test_records_with_wrong_headers_are_errors():
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:page:1>", "WARC-Date": "2020-01-01T00:00:00Z"}
    good = record_block(headers, b"HTTP/1.1 200 OK\r\n\r\nbody")
    parse_record(good)
    for bad in (good[:-1], good + b"x", good.replace(b"WARC-Date", b"Other"), good.replace(b"WARC/1.1", b"HTTP"), good.replace(b"Length: 23", b"Length: x")):
        with pytest.raises(ArchiveError):
            parse_record(bad)
    with pytest.raises(ArchiveError):
        page_of(*parse_record(good))


def test_encoding_equals_sentencepiece_and_decodes_back(documents, no_documents):
    model = read_model()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = round_trip(documents, model).collect()
    assert len(rows) == documents.count()
    for row in rows:
        assert row.decoded == (row.text or "") and row.token_ids == reference.encode(row.text or "")
    again = decode_texts(encode_texts(documents, model), model)
    assert again.where("decoded <> coalesce(text, '')").count() == 0
    assert round_trip(no_documents, model).collect() == []


@pytest.mark.parametrize("spaces", [False, True])
def test_unigram_models_with_byte_fallback(spaces):
    """A small vocabulary made up for the test; pieces have scores, and rare characters become bytes."""
    proto = sentencepiece_model_pb2.ModelProto()
    add = lambda piece, score, kind: proto.pieces.add(piece=piece, score=score, type=kind)
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    add("<unk>", 0, kinds.UNKNOWN), add("<s>", 0, kinds.CONTROL), add("</s>", 0, kinds.CONTROL)
    for byte in range(256):
        add(f"<0x{byte:02X}>", 0, kinds.BYTE)
    for i, piece in enumerate(["▁", "a", "b", "c", "ab", "▁a", "▁ab", "bc", "abc", "▁wor", "ds", "d", "s", "w", "o", "r"]):
        add(piece, -1.3 - 0.37 * i, kinds.NORMAL)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback, proto.trainer_spec.unk_id = 1, True, 0
    proto.normalizer_spec.name, proto.normalizer_spec.remove_extra_whitespaces = "identity", spaces
    model = proto.SerializeToString()
    texts = ["abc words abab", "é abc", "  a  b ", "", *PARITY_TEXTS[2:4]]
    check_parity(Codec(model), sentencepiece.SentencePieceProcessor(model_proto=model), texts)
