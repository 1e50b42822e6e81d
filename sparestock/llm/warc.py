"""Web archives compressed with Zstandard, one frame per record.

An archive begins with a skippable frame that holds the dictionary for all
other frames.  Each of those is one WARC record, so a reader can start at any
of them.  Pages with equal content are stored once; the others are revisit
records that refer to it.  Archive folders must be reachable from all workers
by a path or address that Arrow's file systems open.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparestock.llm.tables import keep

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32 << 10
# Content from which the dictionary of an archive is trained, at most, and the archive's size before compression.
TRAINING_BYTES = 2 << 20
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 64 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NEEDED = ("warc-type", "warc-record-id", "warc-date", "content-length")


class ArchiveError(ValueError):
    """An archive that breaks the format: a bad frame, header, length or digest."""


def payload_digest(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of a text in UTF-8.  Ten hexadecimal digits make eight of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_block(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def page_record(page: dict) -> bytes:
    """The record of one page; a revisit has the headers of the answer but not its content."""
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
    return record_block(headers, answer if revisit else answer + payload)


def _compressor(records: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """The opening frame and a compressor; too few records to train on leave the dictionary empty."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return struct.pack("<II", DICTIONARY_MAGIC, 0), zstandard.ZstdCompressor(write_checksum=True)
    packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
    return struct.pack("<II", DICTIONARY_MAGIC, len(packed)) + packed, zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html, digest, refers_to``) and return the stored list of archives.

    Every attempt at a task writes files of its own.  Only those of the attempt
    that succeeded are in the list, so a lost executor leaves no double record.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        waiting = (page_record(page) for batch in batches for start in range(0, batch.num_rows, 100) for page in batch.slice(start, 100).to_pylist())
        record = next(waiting, None)
        while record is not None:
            first, size = [], 0
            while record is not None and size < TRAINING_BYTES:
                first.append(record)
                size += len(record)
                record = next(waiting, None)
            opening, compressor = _compressor(first)
            name = f"{uuid.uuid4().hex}.warc.zst"
            # Arrow would compress a file of this name once more.
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(opening)
                for one in first:
                    out.write(compressor.compress(one))
                while record is not None and size < ARCHIVE_BYTES:
                    out.write(compressor.compress(record))
                    size += len(record)
                    record = next(waiting, None)
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])

    return keep(pages.mapInArrow(write, "archive string"), "archives")


def _exactly(file, n: int) -> bytes:
    data = file.read(n)
    if len(data) != n:
        raise ArchiveError("the archive ends within its dictionary")
    return data


def _whole_frame(decompressor: zstandard.ZstdDecompressor, data: bytes) -> bytes:
    """The content of a frame, whether or not its header states the size."""
    frame = decompressor.decompressobj()
    try:
        content = frame.decompress(data)
    except zstandard.ZstdError as error:
        raise ArchiveError(f"the dictionary cannot be decoded: {error}") from error
    if not frame.eof:
        raise ArchiveError("the dictionary is cut short")
    return content


def read_frames(file) -> Iterator[bytes]:
    """The content of each frame of an archive, in order, with little more than one record in memory."""
    head = file.read(8)
    decompressor = zstandard.ZstdDecompressor()
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_MAGIC:
        dictionary = _exactly(file, struct.unpack("<I", head[4:])[0])
        if dictionary.startswith(FRAME_MAGIC):
            dictionary = _whole_frame(decompressor, dictionary)
        if dictionary:
            decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        head = b""
    data = head or file.read(READ_BYTES)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ArchiveError("the archive ends within a record")
            try:
                parts.append(frame.decompress(data))
            except zstandard.ZstdError as error:
                raise ArchiveError(f"a frame cannot be decoded: {error}") from error
            data = frame.unused_data if frame.eof else file.read(READ_BYTES)
        yield b"".join(parts)
        data = data or file.read(READ_BYTES)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(frame: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of the one record in a frame, after checks of version, headers and lengths."""
    top, gap, rest = frame.partition(b"\r\n\r\n")
    if not top.startswith(b"WARC/1.") or not gap:
        raise ArchiveError("a frame does not begin with a WARC header")
    headers = _headers(top)
    if missing := [name for name in _NEEDED if name not in headers]:
        raise ArchiveError(f"a record lacks {', '.join(missing)}")
    length = headers["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ArchiveError(f"a record of length {length} has {len(rest) - 4} bytes")
    return headers, rest[:-4]


def _number(name: str | None) -> int | None:
    """The page that ``<urn:page:N>`` names; null for the record ids of other writers."""
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits.removeprefix("-").isdecimal() else None


def _without_chunks(body: bytes) -> bytes:
    """A body sent in chunks, put together; one that is not in chunks, as it is."""
    parts, rest = [], body
    while rest:
        size, _, rest = rest.partition(b"\r\n")
        try:
            n = int(size.partition(b";")[0], 16)
        except ValueError:
            return body
        if n == 0:
            break
        parts.append(rest[:n])
        rest = rest[n + 2 :]
    return b"".join(parts)


def _text(body: bytes, http: dict[str, str]) -> str:
    """A body as text: unpacked, and in UTF-8 if it can be, else in the character set that its header names."""
    if http.get("content-encoding", "").lower() in ("gzip", "x-gzip"):
        try:
            body = zlib.decompressobj(wbits=31).decompress(body)
        except zlib.error:
            pass  # some writers unpack the body and leave the header
    try:
        return body.decode("utf-8", "surrogatepass")
    except UnicodeDecodeError:
        charset = http.get("content-type", "").lower().partition("charset=")[2].partition(";")[0].strip("\"' ")
        try:
            return body.decode(charset or "utf-8", "replace")
        except LookupError:
            return body.decode("utf-8", "replace")


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_of(headers: dict[str, str], block: bytes, need_digests: bool = True) -> dict:
    """What a record says about its page.

    The content of a response must match its digest, and its length where it
    was stored whole and as it is.  Without ``need_digests`` a response may lack
    a SHA-1 digest.  Other records than responses and revisits, such as requests
    or notes about the crawl, have their block as content, and no ``html``.
    """
    kind, name = headers["warc-type"].lower(), headers["warc-record-id"]
    payload, http = block, {}
    if kind in ("response", "revisit") and (block.startswith(b"HTTP/") or not block):
        top, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(top)
    algorithm, _, digest = headers.get("warc-payload-digest", "").rpartition(":")
    stated = http.get("content-length", "")
    size = int(stated) if kind == "revisit" and stated.isdecimal() else len(payload)
    if kind == "response":
        if "chunked" in http.get("transfer-encoding", "").lower():
            whole = _without_chunks(payload)
        else:
            whole = payload
            if stated.isdecimal() and int(stated) != size and "warc-truncated" not in headers and "content-encoding" not in http:
                raise ArchiveError(f"the content of {name} has {size} bytes, not {stated}")
        checked = algorithm.lower() == "sha1" and len(digest) == 32
        if need_digests and not checked:
            raise ArchiveError(f"{name} has no SHA-1 digest of its content")
        # Writers differ in whether the digest is that of the chunks or of the content in them.
        if checked and digest.upper() not in (_sha1(payload), _sha1(whole)):
            raise ArchiveError(f"the content of {name} is not what its digest says")
        payload, size = whole, len(whole)
    return {
        "page_id": _number(name),
        "payload_bytes": size,
        "payload_digest": digest.upper() if len(digest) == 32 else digest or None,
        "record_type": kind,
        "refers_to": _number(headers.get("warc-refers-to")),
        "url": headers.get("warc-target-uri"),
        "html": _text(payload, http) if kind == "response" else None,
        "record_id": name,
        "refers_to_record": headers.get("warc-refers-to"),
    }


_PAGE = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("url", pa.string()),
        ("html", pa.string()),
        ("record_id", pa.string()),
        ("refers_to_record", pa.string()),
    ]
)


def read_archives(archives: DataFrame, folder: str, need_digests: bool = True) -> DataFrame:
    """One row for each record of the listed archives (``archive``) in ``folder``.

    ``html`` is null for all records but responses.  ``page_id`` and
    ``refers_to`` are null for records of other writers, which ``record_id`` and
    ``refers_to_record`` name.  Pass ``need_digests=False`` where these writers
    may leave digests out.  A damaged archive is an error that names it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column("archive").to_pylist()):
            rows, size = [], 0
            with files.open_input_stream(f"{root}/{name}", compression=None) as file:
                try:
                    for frame in read_frames(file):
                        rows.append(page_of(*parse_record(frame), need_digests))
                        size += len(frame)
                        if size > TRAINING_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _PAGE)
                            rows, size = [], 0
                except ArchiveError as error:
                    raise ArchiveError(f"{name}: {error}") from error
            yield pa.RecordBatch.from_pylist(rows, _PAGE)

    shape = (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
        "url string, html string, record_id string, refers_to_record string"
    )
    # The list is tiny, so without a stated number of tasks one of them would read all archives.
    return archives.repartition(max(1, archives.count())).mapInArrow(read, shape)


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, html`` with ``digest`` and ``refers_to``.

    Of pages with equal content of ``least_bytes`` or more, the one with the
    smallest id is stored and the others refer to it.  A null html is empty.
    Repeated rows of that page are all stored.  A page without id refers to the
    stored one if there is any.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html")).withColumn("digest", payload_digest(F.col("html")))
    large = F.octet_length("html") >= least_bytes
    first = pages.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(large & ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return pages.join(first.drop("n"), "digest", "left").withColumn("refers_to", refers).drop("first")
