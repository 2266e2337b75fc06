"""Byte-level BPE encoding and decoding of whole text columns.

A pair of neighbouring bytes that occurs inside no vocabulary token can never be merged,
so a text may be cut between them before encoding: the ids of the parts, encoded on
their own and joined, are the ids of the whole. These forced boundaries are read off the
vocabulary. Texts are cut first at those before white space, and what is not known yet then
at all others where the vocabulary's splitting rule finds the same pieces on both sides, so
that long runs without white space fall into short fragments too. Ids of parts are kept in a
bounded cache per worker: frequent words are encoded once and a text costs one lookup per
word.

The vocabulary file is read by the driver and sent to the workers; they need no access
to its folder.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VOCABULARY = "byte_bpe_50k.json"
# How byte-level vocabularies split a text into pieces before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Space, and the last bytes of white space beyond ASCII (some letters end in them too).
WHITE = [*range(0x09, 0x0E), *range(0x1C, 0x21)]
ENDS_WHITE = [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
APOSTROPHE = ord("'")
CACHED_CHARS = 4_000_000
ROWS_PER_BATCH = 1_000


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder`` (default: environment variable
    ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class ByteBpe:
    """Encoder and decoder for one byte-level BPE vocabulary (tokenizers JSON).

    Unused truncation and padding settings are switched off. Strings of added tokens
    inside a text become those tokens, as in the tokenizers library's defaults.
    """

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        if not isinstance(self.library.pre_tokenizer, pre_tokenizers.ByteLevel):
            raise ValueError("a byte-level BPE vocabulary is needed")
        to_byte = _byte_alphabet()
        tokens = {
            i: bytes(map(to_byte.__getitem__, t))
            for t, i in self.library.get_vocab(with_added_tokens=False).items()
        }
        added = {i: t.content.encode() for i, t in self.library.get_added_tokens_decoder().items()}
        self.token_bytes = [b""] * (max([*tokens, *added]) + 1)
        for i, token in (tokens | added).items():
            self.token_bytes[i] = token
        self.boundary = forced_boundaries([*tokens.values(), *added.values()])
        self._part = parts_pattern(self.boundary)
        self._cut = cuts_inside_parts(self.boundary)
        self._added = re.compile("|".join(re.escape(t.decode()) for t in added.values()) or r"(?!)")
        # ranks in id order merge as the vocabulary's own list does, several times faster
        self._ranks = tiktoken.Encoding(
            "vocabulary",
            pat_str=SPLIT,
            mergeable_ranks={token: i for i, token in tokens.items()},
            special_tokens={},
        )
        self._known: dict[str, bytes] = {}
        self._known_chars = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = [self._part.findall(text) for text in texts]
        known = self._known
        new = list(set().union(*parts).difference(known))
        known.update(zip(new, map(self._fragment_ids, new, self.fragments(new))))
        self._known_chars += sum(map(len, new))
        ids = [b"".join(map(known.__getitem__, own)) for own in parts]
        if self._known_chars > CACHED_CHARS:
            self._known, self._known_chars = {}, 0
        return ids

    def fragments(self, parts: list[str]) -> list[list[str]]:
        """Cut every part at its forced boundaries.

        No cut is made within two bytes after an apostrophe or before one, where the
        splitting rule looks for endings such as ``'ll``.
        """
        encoded = [part.encode() for part in parts]
        joined = b"".join(encoded)
        data = np.frombuffer(joined, np.uint8)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self._cut[data[:-1], data[1:]]
        cut[2:-1] &= data[:-2] != APOSTROPHE
        ends = np.cumsum([0, *map(len, encoded)])
        cut[ends] = True
        at = np.flatnonzero(cut)
        first = np.searchsorted(at, ends).tolist()
        at = at.tolist()
        return [
            [part] if b - a <= 1 else [joined[i:j].decode() for i, j in zip(at[a:b], at[a + 1 : b + 1])]
            for part, a, b in zip(parts, first, first[1:])
        ]

    def _fragment_ids(self, part: str, fragments: list[str]) -> bytes:
        if self._added.search(part):
            fragments = [part]
        ids = [i for fragment in fragments for i in self.part_ids(fragment)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def part_ids(self, part: str) -> list[int]:
        """Ids of a part that is encoded on its own."""
        if self._added.search(part):
            return self.library.encode(part, add_special_tokens=False).ids
        return self._ranks.encode_ordinary(part)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def forced_boundaries(tokens: list[bytes]) -> np.ndarray:
    """Which byte pairs occur inside no token: ``[a, b]`` is true where a text can be cut
    between ``a`` and ``b``, since no token, and so no merge, ever spans them."""
    free = np.ones((256, 256), bool)
    joined = np.frombuffer(b"".join(tokens), np.uint8)
    inside = np.ones(len(joined), bool)
    inside[np.cumsum([len(t) for t in tokens]) - 1] = False
    at = np.flatnonzero(inside)
    free[joined[at], joined[at + 1]] = False
    return free


def parts_pattern(boundary: np.ndarray) -> re.Pattern[str]:
    """The pattern that cuts a text at forced boundaries before white space.

    Byte-level splitting rules start a new piece there too, so cutting changes neither
    pieces nor merges. Bytes that may end a white-space character (as the no-break
    space's last) are left out of the test: tokens of several such characters exist, and
    the pattern never cuts inside them. For a vocabulary with tokens that run from a word
    into white space, the whole text is one part.
    """
    dark = np.setdiff1d(np.arange(256), WHITE + ENDS_WHITE)
    return re.compile(r"\s*\S+|\s+" if boundary[np.ix_(dark, WHITE)].all() else r"[\s\S]+")


def cuts_inside_parts(boundary: np.ndarray) -> np.ndarray:
    """The forced boundaries at which a text may be cut whatever surrounds them.

    The splitting rule starts anew after any character but white space, which it may join
    to what follows, and apostrophes. Characters are never cut in two.
    """
    cuts = boundary.copy()
    cuts[WHITE + ENDS_WHITE + [APOSTROPHE]] = False
    cuts[:, [APOSTROPHE, *WHITE, *range(0x80, 0xC0)]] = False
    return cuts


def send_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file on the driver and broadcast it (a few megabytes at most)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast({"text": f.read()})


def encoder(vocabulary: Broadcast) -> ByteBpe:
    """The worker's encoder: built once, and kept beside the broadcast text with its cache
    for the tasks that follow."""
    kept = vocabulary.value
    if "encoder" not in kept:
        kept["encoder"] = ByteBpe(kept["text"])
    return kept["encoder"]


def _byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the
    others as the characters from U+0100 on, in byte order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def replace_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with ``name`` set: in its place if present, else as the last column."""
    columns = dict(zip(batch.schema.names, batch.columns)) | {name: values}
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def with_field(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    fields = {f.name: f for f in schema.fields} | {name: T.StructField(name, kind)}
    return T.StructType(list(fields.values()))


Batches = Iterator[pa.RecordBatch]


def _lists(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    column = batch.column(name)
    lists = column.fill_null([]) if column.null_count else column
    return lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)


def _encoding(vocabulary: Broadcast, text: str, ids: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        bpe = encoder(vocabulary)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                rows = bpe.encode([t or "" for t in batch.column(text).to_pylist()])
                offsets = np.cumsum([0, *map(len, rows)]) // 4
                flat = pa.py_buffer(b"".join(rows))
                values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, flat])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
                yield replace_column(batch, ids, lists)

    return run


def _decoding(vocabulary: Broadcast, ids: str, text: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        bpe = encoder(vocabulary)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                at, flat = _lists(batch, ids)
                texts = [bpe.decode(flat[a:b]) for a, b in zip(at[:-1], at[1:])]
                yield replace_column(batch, text, pa.array(texts, pa.string()))

    return run


def encode_texts(
    docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids"
) -> DataFrame:
    """Add the token ids (array of int) of each whole text.

    A null or empty text gets an empty array. A column already named ``ids`` is
    replaced; all others pass through. Rows keep their number: repeated rows are encoded
    each, and an empty table gives an empty table.
    """
    vocabulary = send_vocabulary(docs.sparkSession, path)
    schema = with_field(docs.schema, ids, T.ArrayType(T.IntegerType()))
    return docs.mapInArrow(_encoding(vocabulary, text, ids), schema)


def decode_ids(
    docs: DataFrame, path: str, ids: str = "token_ids", text: str = "decoded"
) -> DataFrame:
    """Add the text that each row's token ids stand for; null ids give an empty text.
    Bytes that are not valid UTF-8 become replacement characters. A column already named
    ``text`` is replaced."""
    vocabulary = send_vocabulary(docs.sparkSession, path)
    return docs.mapInArrow(
        _decoding(vocabulary, ids, text), with_field(docs.schema, text, T.StringType())
    )


def check_round_trip(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Encode each whole text and decode it again within one pass over the data; return
    the other columns with ``n_tokens`` and the SHA-256 (lower-case hex) of the ids, as
    little-endian unsigned 32-bit integers, and of the decoded text. Nulls count as
    empty texts."""
    vocabulary = send_vocabulary(docs.sparkSession, path)
    encode = _encoding(vocabulary, text, "token_ids")
    decode = _decoding(vocabulary, "token_ids", text)

    def run(batches: Batches) -> Batches:
        for batch in decode(encode(batches)):
            at, flat = _lists(batch, "token_ids")
            ids = flat.astype("<u4", copy=False)
            digests = {
                "n_tokens": pa.array(np.diff(at), pa.int64()),
                "ids_sha256": pa.array([sha256(ids[a:b].tobytes()).hexdigest() for a, b in zip(at[:-1], at[1:])]),
                "decoded_sha256": pa.array([sha256(t.encode()).hexdigest() for t in batch.column(text).to_pylist()]),
            }
            for name, values in digests.items():
                batch = replace_column(batch, name, values)
            yield batch.drop_columns([text, "token_ids"])

    schema = T.StructType([f for f in docs.schema.fields if f.name not in (text, "token_ids")])
    for name, kind in (("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())):
        schema = with_field(schema, name, kind)
    return docs.mapInArrow(run, schema)


def document_token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give token count and digests of both,
    to compare with any other encoder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return check_round_trip(docs, vocabulary_path())
