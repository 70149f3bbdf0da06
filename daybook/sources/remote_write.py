"""Bulk decoding of push request bodies (snappy-compressed protobuf).

A body is a snappy block holding a protobuf ``WriteRequest``::

    WriteRequest { repeated TimeSeries timeseries = 1; }
    TimeSeries   { repeated Label labels = 1; repeated Sample samples = 2; }
    Label        { string name = 1; string value = 2; }
    Sample       { double value = 1; int64 timestamp = 2; }

Decoding runs in ``mapInArrow`` over Arrow batches of bodies: Spark splits
the requests across tasks, and each task unpacks its bodies with the Arrow
snappy codec and the protobuf package. Samples leave a task in batches of
bounded size. A body that is null, or fails to decompress or decode, fails as a
whole and is reported as undecodable.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import batched, count

import pyarrow as pa
from google.protobuf import descriptor_pb2, descriptor_pool, message, message_factory
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_BATCH = 10_000

#: Fields of each message in the order of their numbers: name, type, and whether it repeats.
MESSAGES = {
    "Label": [("name", "string", False), ("value", "string", False)],
    "Sample": [("value", "double", False), ("timestamp", "int64", False)],
    "TimeSeries": [("labels", "Label", True), ("samples", "Sample", True)],
    "WriteRequest": [("timeseries", "TimeSeries", True)],
}

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("decoded", T.BooleanType()),
        T.StructField("series_index", T.IntegerType()),
        T.StructField("sample_index", T.IntegerType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
        T.StructField("value", T.DoubleType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("position", T.LongType()),
    ]
)


class DecodeError(ValueError):
    """The payload is not a valid compressed WriteRequest."""


@cache
def write_request_class() -> type[message.Message]:
    """The protobuf class of a whole body."""
    field = descriptor_pb2.FieldDescriptorProto
    file = descriptor_pb2.FileDescriptorProto(name="push.proto", package="push", syntax="proto3")
    for name, fields in MESSAGES.items():
        described = file.message_type.add(name=name)
        for number, (label, kind, repeats) in enumerate(fields, 1):
            added = described.field.add(name=label, number=number, label=field.LABEL_REPEATED if repeats else field.LABEL_OPTIONAL)
            if kind in MESSAGES:
                added.type, added.type_name = field.TYPE_MESSAGE, f".push.{kind}"
            else:
                added.type = field.Type.Value(f"TYPE_{kind.upper()}")
    pool = descriptor_pool.DescriptorPool()
    pool.AddSerializedFile(file.SerializeToString())
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("push.WriteRequest"))


def unpacked_size(body: bytes) -> int:
    """The length that a snappy block declares: seven bits a byte, the lowest first."""
    size = 0
    for i, byte in enumerate(body[:5]):
        size |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return size
    raise DecodeError("no length")


def decompress_snappy_block(body: bytes) -> bytes:
    """Decompress a raw snappy block."""
    size = unpacked_size(body)
    # Three bytes stand for 64 at most, so a larger size is not this body's.
    if size > 22 * len(body):
        raise DecodeError("the body is too short for its declared size")
    try:
        return pa.decompress(body, decompressed_size=size, codec="snappy").to_pybytes()
    except (pa.ArrowException, OSError, ValueError) as e:
        raise DecodeError("snappy") from e


def decode_body(body: bytes | None, encoding: str | None) -> message.Message:
    """The WriteRequest in a body."""
    if body is None:
        raise DecodeError("no body")
    try:
        return write_request_class().FromString(decompress_snappy_block(body) if encoding == "snappy" else body)
    except message.DecodeError as e:
        raise DecodeError("protobuf") from e


def _arrow_schema() -> pa.Schema:
    return pa.schema(
        [
            ("request_id", pa.int64()),
            ("decoded", pa.bool_()),
            ("series_index", pa.int32()),
            ("sample_index", pa.int32()),
            ("metric_name", pa.string()),
            ("job", pa.string()),
            ("labels", pa.map_(pa.string(), pa.string())),
            ("value", pa.float64()),
            ("timestamp_ms", pa.int64()),
            ("position", pa.int64()),
        ]
    )


def _decoded_rows(request_id: int, encoding: str | None, body: bytes | None) -> Iterator[tuple]:
    """Rows of one request in the order of the schema."""
    try:
        request = decode_body(body, encoding)
    except DecodeError:
        yield request_id, False, *[None] * 8
        return
    if not any(series.samples for series in request.timeseries):
        yield request_id, True, *[None] * 8
    position = count()
    for i, series in enumerate(request.timeseries):
        labels = {x.name: x.value for x in series.labels}
        name, job = labels.pop("__name__", None), labels.pop("job", None)
        rest = list(labels.items())
        for k, sample in enumerate(series.samples):
            yield request_id, True, i, k, name, job, rest, sample.value, sample.timestamp, next(position)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _arrow_schema()
    requests = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for rows in batched((row for r in requests for row in _decoded_rows(*r)), ROWS_PER_BATCH):
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def decode_requests(requests: DataFrame) -> DataFrame:
    """Decode every request body.

    One row per sample (``decoded`` true); a request without samples gives
    one row with null sample fields, and an undecodable request one row
    with ``decoded`` false.
    """
    return requests.select("request_id", "content_encoding", "body").mapInArrow(
        _decode_batches, DECODED_SCHEMA
    )


def read_remote_write(requests: DataFrame) -> DataFrame:
    """One row per decoded sample: positions, name, job, labels, value and time."""
    return (
        decode_requests(requests)
        .filter("decoded AND sample_index IS NOT NULL")
        .select(
            "request_id", "series_index", "sample_index", "metric_name", "job", "labels", "value", "timestamp_ms"
        )
    )


POSITION_BITS = 24


def pushed_samples(requests: DataFrame) -> DataFrame:
    """The samples of all decodable bodies with the columns that the ingest jobs use.

    ``seq`` numbers them by request and by position in the body. It has room for
    half a trillion requests of 16 million samples each; the job fails beyond that.
    """
    sent = requests.select("request_id", "received_at", "endpoint_path").dropDuplicates(["request_id"])
    samples = decode_requests(requests).where("decoded AND sample_index IS NOT NULL").join(sent, "request_id")
    fits = F.col("request_id").between(0, (1 << 63 - POSITION_BITS) - 1) & (F.col("position") < 1 << POSITION_BITS)
    seq = F.when(fits, F.shiftleft("request_id", POSITION_BITS) + F.col("position"))
    return samples.select(
        seq.otherwise(F.raise_error(F.lit("request_id or a body's length is out of range")).cast("long")).alias("seq"),
        "received_at", "endpoint_path", "metric_name", "job", "labels", F.col("timestamp_ms").alias("sample_ts_ms"), "value",
    )
