"""Decoding packets on the executors.

Each message value is a complete Avro container with its own writer schema
and codec. Spark has no reader for containers held in a column (``from_avro``
reads a bare datum with one fixed schema), so the decode runs as a
``mapInArrow`` job: Spark splits the messages into tasks, ships Arrow batches
to Python workers, and each worker resolves every packet's first record into
the pinned payload struct, caching one compiled reader per writer schema.

The job is narrow: no shuffle separates the message scan from the decoded
rows. Filter and project the messages before decoding, since Catalyst cannot
push predicates through the Python boundary. Pass a payload struct with only
the fields a query needs and the decoder skips the rest of each record.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from alertwell.functions.avro import PacketError, PacketReader, SchemaMismatch, classify, count_records, parse_header
from alertwell.session import prepare_workers

# Extra columns the decoder can add next to the payload.
RECORDS = "records"  # records over all blocks of the packet
SCHEMA_TEXT = "writer_schema"  # the header's avro.schema text
SCHEMA_MD5 = "writer_schema_md5"  # lower-case hex md5 of that text
ALL_RECORDS = "all_records"  # every record of the packet, in order
DECODE_ERROR = "decode_error"  # why a packet was unreadable, when not failing


def _coordinate(rb: pa.RecordBatch, i: int) -> str:
    parts = []
    for name in ("topic", "partition", "offset"):
        idx = rb.schema.get_field_index(name)
        parts.append(str(rb.column(idx)[i].as_py()) if idx >= 0 else "?")
    return ":".join(parts)


def _schema_md5(value: bytes | None) -> str | None:
    """The md5 of a packet's writer schema; None where no header can be read."""
    try:
        return hashlib.md5(parse_header(value).schema_text).hexdigest() if value else None
    except PacketError:
        return None


def decode_packets(
    messages: DataFrame,
    payload: T.StructType,
    *,
    value_col: str = "value",
    records: bool = False,
    schema_text: bool = False,
    schema_md5: bool = False,
    all_records: bool = False,
    on_error: str = "fail",
    unless_schema_md5: str | None = None,
) -> DataFrame:
    """Adds the first record's payload fields (and optional extras) to each message.

    Every input column except ``value_col`` passes through unchanged, in
    order, followed by the fields of ``payload`` and the requested extras.
    Fields are matched by exact name at any depth; fields the writer lacks are
    NULL, extra writer fields are skipped, safe widening passes and any other
    type change fails the job. A packet that is not a readable container with
    a first record fails the job, naming its coordinate, unless ``on_error``
    is ``"null"``: then the payload is NULL and ``decode_error`` holds the
    reason (``bad_magic``, ``no_record`` or ``corrupt``). Packets whose writer
    schema has the md5 ``unless_schema_md5`` are left out, records unread.
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    passthrough = [f for f in messages.schema.fields if f.name != value_col]
    clash = {f.name for f in passthrough} & {f.name for f in payload.fields}
    if clash:
        raise ValueError(f"payload fields {sorted(clash)} clash with message columns")
    out_fields = list(passthrough) + [T.StructField(f.name, f.dataType, True) for f in payload.fields]
    if records:
        out_fields.append(T.StructField(RECORDS, T.LongType(), True))
    if schema_text:
        out_fields.append(T.StructField(SCHEMA_TEXT, T.StringType(), True))
    if schema_md5:
        out_fields.append(T.StructField(SCHEMA_MD5, T.StringType(), True))
    if all_records:
        out_fields.append(T.StructField(ALL_RECORDS, T.ArrayType(payload, True), True))
    if on_error == "null":
        out_fields.append(T.StructField(DECODE_ERROR, T.StringType(), True))
    out_schema = T.StructType(out_fields)

    pass_names = [f.name for f in passthrough]
    payload_names = [f.name for f in payload.fields]
    payload_arrow = [to_arrow_type(f.dataType) for f in payload.fields]
    all_arrow = to_arrow_type(T.ArrayType(payload, True)) if all_records else None
    fail = on_error == "fail"
    ordered = messages.select(*pass_names, value_col)
    prepare_workers(messages.sparkSession)

    def decode(batches):
        reader = PacketReader(payload)
        for rb in batches:
            if unless_schema_md5 is not None:
                rb = rb.filter(pa.array([_schema_md5(v) != unless_schema_md5 for v in rb.column(len(pass_names)).to_pylist()], pa.bool_()))
            values = rb.column(len(pass_names)).to_pylist()
            n = len(values)
            cols: list[list] = [[None] * n for _ in payload_names]
            rec_counts = [None] * n if records else None
            texts = [None] * n if (schema_text or schema_md5) else None
            every = [None] * n if all_records else None
            errors = [None] * n if not fail else None
            for i, buf in enumerate(values):
                if buf is None or len(buf) == 0:
                    continue
                try:
                    if all_records:
                        recs, header = reader.all(buf)
                        every[i] = recs
                        if not recs:
                            raise PacketError("no_record", "the container holds no record")
                        first = recs[0]
                    else:
                        first, header = reader.first(buf)
                    if records:
                        rec_counts[i] = len(every[i]) if all_records else count_records(buf, header)
                except (PacketError, SchemaMismatch) as exc:
                    if fail or isinstance(exc, SchemaMismatch):
                        raise RuntimeError(
                            f"cannot decode packet at {_coordinate(rb, i)}: {exc}"
                        ) from None
                    errors[i] = exc.reason
                    if all_records:
                        every[i] = None
                    continue
                for j, name in enumerate(payload_names):
                    cols[j][i] = first[name]
                if texts is not None:
                    texts[i] = header.schema_text
            arrays = [rb.column(k) for k in range(len(pass_names))]
            arrays += [pa.array(c, type=t) for c, t in zip(cols, payload_arrow)]
            if records:
                arrays.append(pa.array(rec_counts, type=pa.int64()))
            if schema_text:
                arrays.append(
                    pa.array([t.decode("utf-8", "replace") if t is not None else None for t in texts],
                             type=pa.string())
                )
            if schema_md5:
                arrays.append(
                    pa.array([hashlib.md5(t).hexdigest() if t is not None else None for t in texts],
                             type=pa.string())
                )
            if all_records:
                arrays.append(pa.array(every, type=all_arrow))
            if errors is not None:
                arrays.append(pa.array(errors, type=pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in out_schema.fields])

    return ordered.mapInArrow(decode, out_schema)


def unreadable_packets(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """The messages whose non-empty value is unreadable as a packet, with the ``reason``."""
    out_schema = T.StructType([*messages.schema.fields, T.StructField("reason", T.StringType(), True)])
    position = messages.columns.index(value_col)

    def run(batches):
        for rb in batches:
            reasons = pa.array([classify(v) if v else None for v in rb.column(position).to_pylist()], pa.string())
            checked = pa.RecordBatch.from_arrays([*rb.columns, reasons], names=out_schema.names)
            yield checked.filter(reasons.is_valid())

    prepare_workers(messages.sparkSession)
    return messages.mapInArrow(run, out_schema)


def header_schemas(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``writer_schema_md5`` and ``writer_schema`` (header text); records stay closed.

    The text, often longer than the rest of the row, comes only with the first
    message of each schema in a task and is NULL in the others.
    """
    passthrough = [f for f in messages.schema.fields if f.name != value_col]
    out_schema = T.StructType(
        list(passthrough)
        + [T.StructField(SCHEMA_TEXT, T.StringType(), True), T.StructField(SCHEMA_MD5, T.StringType(), True)]
    )
    pass_names = [f.name for f in passthrough]

    def run(batches):
        told = set()
        for rb in batches:
            values = rb.column(len(pass_names)).to_pylist()
            texts, digests = [], []
            for i, v in enumerate(values):
                if not v:
                    texts.append(None)
                    digests.append(None)
                    continue
                try:
                    h = parse_header(v)
                except PacketError as exc:
                    raise RuntimeError(f"cannot read packet header at {_coordinate(rb, i)}: {exc}") from None
                digests.append(hashlib.md5(h.schema_text).hexdigest())
                texts.append(None if digests[-1] in told else h.schema_text.decode("utf-8", "replace"))
                told.add(digests[-1])
            arrays = [rb.column(k) for k in range(len(pass_names))]
            arrays += [pa.array(texts, type=pa.string()), pa.array(digests, type=pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in out_schema.fields])

    prepare_workers(messages.sparkSession)
    return messages.select(*pass_names, value_col).mapInArrow(run, out_schema)
