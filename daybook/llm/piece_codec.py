"""SentencePiece encoding and decoding by a table of distinct marked words.

SentencePiece turns each space into a marker at the head of the word that
follows. When no piece of the model has a marker after another character,
pieces never cross from one marked word into the next. Each worker then
segments every distinct marked word once, keeps its ids in a table and joins
the ids back by position. For other models, or ones that rewrite the text, the
whole text is one word, which gives the same ids more slowly.

Defined results: null and empty texts have no ids, and decode to the empty text.
Repeated rows are encoded each; other columns are kept.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from daybook.llm.batches import slices
from daybook.session import ship_library

MARKER = "▁"
MARKED_WORD = re.compile(" *[^ ]+| +")
LONGEST_KEPT = 40
KEPT_WORDS = 100_000

_codecs: dict[str, PieceCodec] = {}


class WordTable(dict[str, bytes]):
    """Packed ids by marked word, written without its first marker. A word is segmented when first asked for."""

    def __init__(self, pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        # The library puts a marker before any text except the empty one.
        ids = array("i", self.pieces.encode(word) if word else [self.pieces.piece_to_id(MARKER)]).tobytes()
        if len(word) <= LONGEST_KEPT:
            if len(self) > KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


class PieceCodec:
    """One model with its table of marked words (ids as packed 32-bit integers)."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.pieces = SentencePieceProcessor(model_file=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.pieces.serialized_model_proto())
        rules = proto.normalizer_spec
        self.by_word = (
            proto.trainer_spec.model_type == proto.trainer_spec.BPE
            and proto.trainer_spec.byte_fallback
            and not proto.trainer_spec.treat_whitespace_as_suffix
            and not rules.precompiled_charsmap
            and rules.add_dummy_prefix
            and rules.escape_whitespaces
            and not rules.remove_extra_whitespaces
            and not any(MARKER in p.piece.lstrip(MARKER) for p in proto.pieces)
        )
        self.words = WordTable(self.pieces)
        self.decimals = [b"%d" % i for i in range(len(proto.pieces))]
        kinds = proto.SentencePiece
        #: What each piece stands for; None where the library must decide.
        self.surfaces = [
            bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE
            else p.piece.replace(MARKER, " ").encode() if p.type == kinds.NORMAL
            else None
            for p in proto.pieces
        ]

    def encode(self, text: str) -> array:
        """Ids of a text."""
        if not text or not self.by_word:
            return array("i", self.pieces.encode(text))
        text = text.replace(MARKER, " ")
        if text[0] == " " or text[-1] == " " or "  " in text:
            words = [w[1:] for w in MARKED_WORD.findall(" " + text)]
        else:
            words = text.split(" ")
        return array("i", b"".join(map(self.words.__getitem__, words)))

    def decode(self, ids: Sequence[int]) -> str:
        """The text that the library's decode gives."""
        try:
            text = b"".join(map(self.surfaces.__getitem__, ids)).decode()
        except (TypeError, UnicodeDecodeError):  # control or unknown pieces, or bytes that are no text
            return self.pieces.decode(list(ids))
        return text[1:] if self.by_word and text.startswith(" ") else text if self.by_word else self.pieces.decode(list(ids))

    def digests(self, text: str) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids (decimal, joined by commas) and of the text they decode to."""
        ids = self.encode(text)
        listed = b",".join(map(self.decimals.__getitem__, ids))
        return len(ids), sha256(listed).hexdigest(), sha256(self.decode(ids).encode()).hexdigest()


def codec(model: str) -> PieceCodec:
    """The worker's codec for a model file."""
    if model not in _codecs:
        _codecs.clear()
        _codecs[model] = PieceCodec(model)
    return _codecs[model]


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """Add ``ids``, the piece ids of ``text``. ``model`` is the path of a model file on every worker."""
    ship_library(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [codec(model).encode(x.as_py() or "") for x in batch.column("text")]
            ends = pa.array(accumulate(map(len, ids), initial=0), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(ids))]))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "ids"])

    rows = docs.select(*[c for c in docs.columns if c != "ids"])
    return rows.mapInArrow(encode, StructType([*rows.schema.fields, StructField("ids", ArrayType(IntegerType()))]))


def decoded(docs: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that the library gives for ``ids``."""
    ship_library(docs.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [codec(model).decode(x.as_py() or []) for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    rows = docs.select(*[c for c in docs.columns if c != "decoded"])
    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField("decoded", StringType())]))


def round_trip_digests(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens and digests of the ids and of the decoded text.

    Only digests leave the workers, so ids and texts aren't copied back to the JVM.
    """
    ship_library(docs.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [codec(model).digests(x.as_py() or "") for x in batch.column("text")]
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
