"""Read WARC records (ISO 28500) as rows: split files, parse records and canonicalise URLs."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    instr,
    lit,
    lower,
    nullif,
    nvl,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    unhex,
    upper,
    when,
)

from brewlake.llm.documents import let
from brewlake.llm.tasks import Columns, map_batches

# Query parameters that identify the traffic source and never affect the content.
TRACKING_PARAMETER = r"(?i)^(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|$)"

_URL = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
_DEFAULT_PORT = r"^(?:(http://.*):(?:80)?|(https://.*):(?:443)?)$"
_UNRESERVED_ESCAPE = r"(?i)^(?:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]+)")
_RECORDS_PER_BATCH = 64


def split_files(files: DataFrame) -> DataFrame:
    """Split plain or gzipped WARC files into one ``record`` per row.

    Expects ``path`` and ``content`` columns, as produced by Spark's ``binaryFile`` source. A
    corrupt file fails the job with an error that includes its path.
    """

    def extract_records(batch: pa.RecordBatch) -> Iterator[Columns]:
        for path, content in zip(batch["path"], batch["content"]):
            records = _iter_records(path.as_py(), content.as_py() or b"")
            yield from ([chunk] for chunk in batched(records, _RECORDS_PER_BATCH))

    return map_batches(
        files.select("path", "content"), extract_records, "record binary"
    )


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse each binary ``record`` and its HTTP response, if it has one.

    Returns ``record_id``, ``kind``, ``url``, ``date``, ``profile``, ``is_truncated``, ``status``,
    ``headers`` as an array of (lowercase ``name``, ``value``), and ``payload`` as bytes. Missing or
    malformed fields are null or empty, and no rows are dropped. Only the headers are decoded.
    """

    def get_field(name: str) -> Column:
        value = regexp_extract("head", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
        return nullif(rtrim(value), lit(""))

    record = col("record").cast("binary")
    block = col("block")
    length = col("length")
    df = raw_df.select(record.alias("record"), _extract_head(record).alias("head"))
    df = df.select("*", get_field("Content-Length").try_cast("int").alias("length"))
    body = _extract_body(record, col("head"))
    df = df.withColumn("block", substr(body, lit(1), nvl(length, F.length(record))))
    is_http = substring(block, 1, 5) == lit(b"HTTP/")
    df = df.withColumn("http_head", when(is_http, _extract_head(block)))
    is_truncated = get_field("WARC-Truncated").isNotNull() | (F.length(block) < length)
    return df.select(
        get_field("WARC-Record-ID").alias("record_id"),
        lower(get_field("WARC-Type")).alias("kind"),
        btrim(get_field("WARC-Target-URI"), lit("<>")).alias("url"),
        get_field("WARC-Date").try_cast("timestamp").alias("date"),
        get_field("WARC-Profile").alias("profile"),
        coalesce(is_truncated, lit(False)).alias("is_truncated"),
        regexp_extract("http_head", r"^HTTP/\S+ ([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers(col("http_head")).alias("headers"),
        _extract_body(block, col("http_head")).alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching the lowercase ``name``, or null."""
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form (RFC 3986, section 6).

    Lowercases the scheme and host, normalises percent-encoding, resolves dot segments and sorts
    query parameters. Drops the default port, tracking parameters and the fragment. Text that is not
    an absolute URL is only trimmed.
    """

    def rebuild_url(text: Column) -> Column:
        scheme, user, host, path, query = (
            regexp_extract(text, _URL, n) for n in range(1, 6)
        )
        origin = concat(lower(scheme), lit("://"), user, lower(host))
        origin = regexp_replace(origin, _DEFAULT_PORT, "$1$2")
        params = F.filter(
            split(query, "&"), lambda param: ~param.rlike(TRACKING_PARAMETER)
        )
        query = nullif(array_join(sort_array(array_remove(params, "")), "&"), lit(""))
        canonical = concat_ws("?", concat(origin, _remove_dot_segments(path)), query)
        return when(scheme != "", canonical).otherwise(text)

    return let(_normalise_escapes(trim(url)), rebuild_url)


def _normalise_escapes(url: Column) -> Column:
    def normalise_part(part: Column, index: Column) -> Column:
        hex_code = substring(part, 1, 2)
        rest = substr(part, lit(3))
        return (
            when(index == 0, part)
            .when(
                part.rlike(_UNRESERVED_ESCAPE),
                concat(unhex(hex_code).cast("string"), rest),
            )
            .when(
                part.rlike(r"^\p{XDigit}{2}"), concat(lit("%"), upper(hex_code), rest)
            )
            .otherwise(concat(lit("%"), part))
        )

    normalised = array_join(transform(split(url, "%"), normalise_part), "")
    return when(url.contains("%"), normalised).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        child = array_append(acc, segment)
        return when(segment == ".", acc).when(segment == "..", parent).otherwise(child)

    segments = split(substr(regexp_replace(path, r"(/\.\.?)$", "$1/"), lit(2)), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), apply_segment
    )
    resolved_path = concat(lit("/"), array_join(resolved_segments, "/"))
    return when(path.contains("/.") | (path == ""), resolved_path).otherwise(path)


def _extract_head(message: Column) -> Column:
    """Return the header block (everything before the first empty line) as a string."""
    return substring_index(
        substring_index(message.cast("string"), "\n\r\n", 1), "\n\n", 1
    )


def _extract_body(message: Column, head: Column) -> Column:
    head_length = octet_length(head)
    is_bare_lf = substr(message, head_length + 2, lit(1)) == lit(b"\n")
    return substr(message, head_length + when(is_bare_lf, 3).otherwise(4))


def _parse_headers(head: Column) -> Column:
    """Parse the header fields after the start line, unfolding indented continuation lines."""

    def parse_line(line: Column) -> Column:
        name = lower(trim(substring_index(line, ":", 1)))
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t\r"))
        return struct(name.alias("name"), value.alias("value"))

    lines = split(regexp_replace(coalesce(head, lit("")), r"\r?\n[ \t]+", " "), "\n")
    return transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_line,
    )


def _iter_records(path: str, content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for head in filter(bytes.strip, stream):
            while head.startswith(b"WARC/") and (line := stream.readline()).strip():
                head += line
            length_match = _CONTENT_LENGTH.search(head)
            if not length_match:
                raise ValueError(f"{path} has a record without a length")
            yield b"".join([head, b"\r\n", stream.read(int(length_match[1]))])
    except (OSError, EOFError) as error:
        raise ValueError(f"{path} cannot be unpacked") from error
