"""Deriving metadata and plain-text records from archived web responses (WARC).

Every response record gives two records that refer to it: ``metadata`` with the headers
and digests of the source, and ``conversion`` with the page as plain text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import sha256
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.html_blocks import blocks

FIELDS = ["record_id", "record_type", "refers_to", "target_uri", "date", "source_digest", "block_digest", "header", "block"]
_BREAK = b"\r\n\r\n"
# The line before each chunk of a body: its length in hexadecimal, and what may follow that.
_CHUNK = re.compile(rb"(?:\r\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
# How zlib is told the format of a content encoding; "deflate" is sent with and without a header.
_WINDOW_BITS = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}


def _named_fields(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, colon, value in (x.partition(":") for x in lines) if colon}


def _unchunked(body: bytes) -> bytes:
    """The data of a body sent in chunks; ``body`` itself if it does not start with a chunk."""
    parts, at = [], 0
    while found := _CHUNK.match(body, at):
        at = found.end() + int(found[1], 16)
        parts.append(body[found.end():at])
        if found.end() == at:
            break
    return b"".join(parts) if parts else body


def _unpacked(body: bytes, fields: dict[str, str]) -> bytes:
    """A body without its transfer and content encodings.

    Archives may store decoded bodies under the old headers, so what is not encoded stays as it
    is. Of a body cut short, the part that can be read is kept.
    """
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    for name in reversed(fields.get("content-encoding", "").lower().split(",")):
        for bits in _WINDOW_BITS.get(name.strip(), ()):
            try:
                body = _inflated(body, bits)
                break
            except zlib.error:
                continue
    return body


def _inflated(packed: bytes, bits: int) -> bytes:
    """All members of a compressed body, one after the other."""
    parts = []
    while packed:
        member = zlib.decompressobj(bits)
        try:
            parts.append(member.decompress(packed))
        except zlib.error:
            if not parts:
                raise
            break  # padding behind the last member
        packed = member.unused_data
    return b"".join(parts)


def _plain_text(body: bytes, content_type: str) -> str:
    charset = re.search(r"charset=[\"']?([\w.:-]+)", content_type, re.I)
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a charset that nobody knows
        page = body.decode("utf-8", "replace")
    if not re.search("html|xml", content_type or "html", re.I):
        return page
    return "\n".join(text for *_, text in blocks(page) if text is not None)


def derived_records(record: bytes) -> list[dict[str, str | None]]:
    """The metadata and the conversion record of one response record; none for other records."""
    head, found, content = record.partition(_BREAK)
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    source = _named_fields(lines)
    if not found or not version.startswith("WARC/") or source.get("warc-type", "").lower() != "response":
        return []
    content = content[:int(n)] if (n := source.get("content-length", "")).isdigit() else content.removesuffix(_BREAK)
    http, _, body = content.partition(_BREAK)
    status, *http_lines = http.decode("iso-8859-1").split("\r\n")
    digest = source.get("warc-payload-digest") or f"sha256:{sha256(body).hexdigest()}"
    notes = [f"source-status: {status}", f"source-payload-digest: {digest}",
             *(f"source-block-digest: {d}" for d in [source.get("warc-block-digest")] if d),
             *(f"source-header: {line}" for line in http_lines if line)]
    fields = _named_fields(http_lines)
    text = _plain_text(_unpacked(body, fields), fields.get("content-type", ""))
    kinds = [("metadata", "application/warc-fields", "\r\n".join(notes) + "\r\n"),
             ("conversion", "text/plain; charset=utf-8", text)]
    return [_record(source, digest, *kind) for kind in kinds]


def _record(source: dict[str, str], digest: str, kind: str, content_type: str, block: str) -> dict[str, str | None]:
    source_id = source.get("warc-record-id", "")
    data = block.encode("utf-8", "replace")
    own = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{source_id}#{kind}')}>",
        "WARC-Refers-To": source_id, "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"), "WARC-Block-Digest": f"sha256:{sha256(data).hexdigest()}",
        "Content-Type": content_type, "Content-Length": str(len(data)),
    }
    header = "\r\n".join(["WARC/1.0", *(f"{k}: {v}" for k, v in own.items() if v)])
    return dict(zip(FIELDS, [own["WARC-Record-ID"], kind, source_id, own["WARC-Target-URI"], own["WARC-Date"],
                             digest, own["WARC-Block-Digest"], header, data.decode()]))


def _derived():
    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: string' for name in FIELDS)}>>")
    def derived(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([(name, pa.string()) for name in FIELDS]))
        for records in batches:
            yield pa.array([derived_records(r.as_py() or b"") for r in records], kind)
    return derived


def derive_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """Two rows per response record in the binary column ``record``, beside the other columns.

    ``refers_to`` is the id of the source record, ``source_digest`` the payload digest it
    states (computed if it states none), ``header`` and ``block`` are the parts of the new
    record. Its id follows from the source's, so a repeated run names it alike. Null, cut off
    and other records give no rows; columns with the names of the new ones are replaced.
    """
    kept = [F.col(c) for c in responses.columns if c != record and c not in FIELDS]
    return responses.select(*kept, F.explode(_derived()(record)).alias("derived_")).select(*kept, "derived_.*")


def write_records(records: DataFrame, path: str) -> None:
    """Writes derived records as gzipped WARC files, one per partition, in the new folder ``path``."""
    (records.select(F.concat_ws("\r\n\r\n", "header", "block"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
