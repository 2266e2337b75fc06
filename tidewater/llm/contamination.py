"""Benchmark items in documents, also with other numbers, names and units.

Every text is read in several ways: word for word, with typed placeholders for numbers and
units of measure, and with placeholders for names as well. Names are the capitalised words
within sentences in one reading and all capitalised words in another, since a sentence may
begin with a name or not. Case matters only for names, and a sentence written wholly in
capitals shows none.
Windows of ``window`` words are joined by hash between benchmark and documents, each
reading with its like. A window shared word for word always counts. Other matches count only
if the slots are consistent over all windows of one place and reading: wherever a value of
the item returns, the value that stands for it in the document must return too. A question
with new numbers is thus caught, and a chance likeness of shape is not. Windows with placeholders in which less than
half the words are literal say too little and are not used. Capitalised words that begin a
sentence may be literal or not: with them, a third must be literal, and half the words must
be the same in both texts. Names side by side are one slot, so a full name may stand for a
first name.

In scripts without spaces every character is a word. Items shorter than a window must occur
whole, and the shortest as a sentence of their own. Windows that more than ``SHARED_ITEMS``
different items have, such as a common instruction, count for none of them unless an item
has no others.

The item windows' hashes are sent to the workers in blocks of at most ``BLOCK_KEYS``;
a larger benchmark takes several passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.store import stored

TEMPLATE_WORDS = 12
SENTENCE_WORDS = 6  # shorter items must stand between sentence ends
SHARED_ITEMS = 2
BLOCK_KEYS = 4_000_000
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres"
    " mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons"
    " ml cl l liter liters litre litres gallon gallons s sec min h hr second seconds minute minutes"
    " hour hours day days week weeks month months year years km/h mph usd eur dollar dollars euro euros"
    " cent cents percent degrees"
).split()

NUMBER, NAME, UNIT = (np.uint64(x) for x in (0x6E756D626572, 0x6E616D65, 0x756E6974))
SURE_NAMES = 2  # the last reading whose names all stand within sentences
_ROWS = "doc_id long, at int, reading int, key long, slots array<long>"

# the characters of two bytes in UTF-8: Latin with accents, Greek, Cyrillic and others
_TWO_BYTES = [chr(code) for code in range(0x800)]
_SMALL = np.array([c.islower() for c in _TWO_BYTES])
_LOWER = np.array([ord(c.lower()) if len(c.lower().encode()) == len(c.encode()) else ord(c) for c in _TWO_BYTES])


def _ahead(data: np.ndarray, n: int) -> np.ndarray:
    return np.append(data[n:], np.zeros(min(n, len(data)), np.uint8))


def _wide_punctuation(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the punctuation of East Asian scripts begins (U+3000 to U+303F and U+FF01 to
    U+FF1F without digits), and which of it ends a sentence."""
    second, third = _ahead(data, 1), _ahead(data, 2)
    full = (data == 0xEF) & (second == 0xBC) & ((third < 0x90) | ((third >= 0x9A) & (third <= 0x9F)))
    ends = ((data == 0xE3) & (second == 0x80) & (third == 0x82)) | (full & np.isin(third, [0x81, 0x9F]))
    return full | ((data == 0xE3) & (second == 0x80)), ends


def _single_characters(data: np.ndarray) -> np.ndarray:
    """Bytes at which a word begins because the script has no spaces: at and after every
    Thai, Lao, Burmese, Khmer, Japanese and Chinese character."""
    second = _ahead(data, 1)
    three = ((data == 0xE0) & (second >= 0xB8) & (second <= 0xBB)) | ((data == 0xE1) & np.isin(second, [0x80, 0x81, 0x82, 0x9E, 0x9F]))
    three |= ((data == 0xE3) & (second >= 0x81)) | ((data >= 0xE4) & (data <= 0xE9))
    four = (data == 0xF0) & (second >= 0xA0) & (second <= 0xB3)
    begins = three | four
    begins[3:] |= three[:-3]
    begins[4:] |= four[:-4]
    return begins


def _word_bytes(data: np.ndarray) -> np.ndarray:
    """Letters and digits, and a point or comma between two digits."""
    digit = (data >= 0x30) & (data <= 0x39)
    lower = w.lower_case(data)
    inside = digit | ((lower >= 0x61) & (lower <= 0x7A)) | (data >= 0x80)
    between = np.zeros(len(data), bool)
    between[1:-1] = digit[:-2] & digit[2:] & ((data[1:-1] == 0x2E) | (data[1:-1] == 0x2C))
    wide, _ = _wide_punctuation(data)
    for n in range(min(3, len(data))):
        inside[n:] &= ~wide[: len(data) - n]
    return inside | between


def _letter_case(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes in lower case, and which bytes begin a small letter; letters of three
    bytes and more stay as they are."""
    lower = w.lower_case(data)
    small = (data >= 0x61) & (data <= 0x7A)
    at = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xDF))
    code = (data[at] & 0x1F).astype(np.int64) << 6 | data[at + 1] & 0x3F
    small[at] = _SMALL[code]
    lower[at], lower[at + 1] = 0xC0 | _LOWER[code] >> 6, 0x80 | _LOWER[code] & 0x3F
    return lower, small


def _in_capitals(starts: np.ndarray, opens: np.ndarray, small: np.ndarray) -> np.ndarray:
    """Which words stand in a sentence without a small letter."""
    if not len(starts):
        return np.zeros(0, bool)
    begins = starts[opens]
    count = np.append(0, np.cumsum(small))
    return (count[np.append(begins[1:], len(small))] == count[begins])[np.cumsum(opens) - 1]


def readings(block: w.Words) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Value of each word of a block, whether it begins a sentence and, for every reading,
    its code and whether it is a slot. The first reading has no slots; each has all those of
    the one before."""
    data, starts = block.data, block.starts
    lower, small = _letter_case(data)
    first, second = starts, np.minimum(starts + 1, max(len(data) - 1, 0))
    capital = (lower[first] != data[first]) | ((data[first] >= 0xC3) & (lower[second] != data[second]))
    # a capital after a full stop, colon, question or exclamation mark or line break, or
    # at the start of a text, says nothing about names
    stop = np.isin(data, np.frombuffer(b".:!?\n\r", np.uint8)) | _wide_punctuation(data)[1]
    stops = np.append(0, np.cumsum(stop))
    previous = np.append(0, block.ends[:-1])[: len(starts)]
    opens = stops[starts] > stops[previous]
    opens[block.first[:-1][np.diff(block.first) > 0]] = True
    values = w.word_hashes(w.Words(block.row, lower, starts, block.ends, block.first))
    number = (data[first] >= 0x30) & (data[first] <= 0x39)
    unit = np.isin(values, _unit_hashes())
    any_name = capital & ~unit & ~_in_capitals(starts, opens, small)
    name = any_name & ~opens
    amounts = np.select([number, unit], [NUMBER, UNIT], values)
    return values, opens, [
        (values, np.zeros(len(values), bool)),
        (amounts, number | unit),
        (np.where(name, NAME, amounts), number | unit | name),
        (np.where(any_name, NAME, amounts), number | unit | any_name),
    ]


def _unit_hashes() -> np.ndarray:
    block = next(w.word_blocks(pa.array([" ".join(UNITS)])))
    return w.word_hashes(block)


def _joined_names(block: w.Words, values: np.ndarray, opens: np.ndarray, codes: np.ndarray, *slots: np.ndarray) -> tuple:
    """Make one word of names that stand side by side in a sentence; its value stands for all."""
    name = codes == NAME
    kept = np.ones(len(codes), bool)
    kept[1:] = ~(name[1:] & name[:-1] & ~opens[1:])
    if kept.all():
        return block, values, codes, *slots
    at = np.flatnonzero(kept)
    first = np.searchsorted(at, block.first)
    joined = w.Words(block.row, block.data, block.starts[at], block.ends[at], first, block.text_starts)
    runs = np.diff(np.append(at, len(codes))) > 1
    values = np.where(runs, w.mix(np.add.reduceat(w.mix(values), at)), values[at])
    return joined, values, codes[at], *(s[at] for s in slots)


def _windows(texts: pa.Array, lengths: list[int], whole_items: bool = False) -> Iterator[tuple]:
    """Usable windows of every reading: ``(length, reading, block, first words, hashes, values, slots)``.
    The shortest must be whole sentences unless ``whole_items`` says that whole texts are
    looked at."""
    for block in w.word_blocks(texts, inside_word=_word_bytes, begins_word=_single_characters):
        values, opens, ways = readings(block)
        sure_slots = ways[SURE_NAMES][1]
        for reading, (codes, slots) in enumerate(ways):
            sure = sure_slots if reading > SURE_NAMES else slots
            view, own_values, codes, slots, sure = _joined_names(block, values, opens, codes, slots, sure)
            filled_up, sure_up = np.append(0, np.cumsum(slots)), np.append(0, np.cumsum(sure))
            for length in lengths:
                if length < SENTENCE_WORDS and reading:
                    continue
                usable = w.whole_windows(view, length)
                n = len(usable)
                if length < SENTENCE_WORDS and not whole_items:
                    usable &= opens[:n] & np.append(opens, True)[length : length + n]
                usable &= 2 * (sure_up[length : length + n] - sure_up[:n]) <= length
                if reading > SURE_NAMES:
                    usable &= 3 * (filled_up[length : length + n] - filled_up[:n]) <= 2 * length
                at = np.flatnonzero(usable)
                keys = w.mix(w.window_hashes(codes, length)[at] + np.uint64(reading))
                yield length, reading, view, at, keys, own_values, slots


def _slot_values(at: np.ndarray, length: int, values: np.ndarray, slots: np.ndarray) -> list:
    signed = values.view(np.int64)
    return [signed[a : a + length][slots[a : a + length]] for a in at.tolist()]


def _rows(parts: list[tuple]) -> pa.RecordBatch:
    ids, at, readings, keys, slots = zip(*parts) if parts else ([], [], [], [], [])
    join = lambda x, kind: pa.array(np.concatenate([np.zeros(0, kind), *x]).astype(kind))
    return pa.RecordBatch.from_arrays(
        [join(ids, np.int64), join(at, np.int32), join(readings, np.int32), join(keys, np.int64), pa.array([s for own in slots for s in own], pa.list_(pa.int64()))],
        names=["doc_id", "at", "reading", "key", "slots"],
    )


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Every usable window of the items; items shorter than ``window`` are one window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(), []
            for length, reading, block, at, keys, values, slots in _windows(batch.column(1), list(range(1, window + 1)), whole_items=True):
                owner = np.searchsorted(block.first, at, "right") - 1
                size = np.diff(block.first)[owner]
                use = (size == length) | ((length == window) & (size > window))
                at, owner, keys = at[use], owner[use], keys[use]
                begin = (at - block.first[owner]) * 100 + length
                parts.append((ids[block.row + owner], begin, np.full(len(at), reading), keys.view(np.int64), _slot_values(at, length, values, slots)))
            yield _rows(parts)

    return benchmark.mapInArrow(run, _ROWS)


def _telling(items: DataFrame) -> DataFrame:
    """Leave out windows that too many items share, if an item has others. Items with equal
    windows throughout are copies and count as one."""
    versions = items.groupBy("doc_id").agg(F.bit_xor(F.xxhash64("at", "key")).alias("version"))
    shared = items.join(versions, "doc_id").groupBy("key").agg((F.count_distinct("version") > SHARED_ITEMS).alias("shared"))
    marked = items.join(shared, "key")
    own = marked.where("not shared").select("doc_id").distinct()
    kept = marked.where("not shared").unionByName(marked.where("shared").join(own, "doc_id", "left_anti"))
    return kept.select(*items.columns)


def _document_windows(docs: DataFrame, keys: np.ndarray, lengths: list[int]) -> DataFrame:
    """Windows of the documents whose hash is among the sorted ``keys``."""
    wanted = docs.sparkSession.sparkContext.broadcast(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.append(wanted.value, ~np.uint64(0))
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(), []
            for length, reading, block, at, found, values, slots in _windows(batch.column(1), lengths):
                hit = known[np.searchsorted(known[:-1], found)] == found
                at, found = at[hit], found[hit]
                if len(at):
                    owner = np.searchsorted(block.first, at, "right") - 1
                    begin = at - block.first[owner]
                    parts.append((ids[block.row + owner], begin, np.full(len(at), reading), found.view(np.int64), _slot_values(at, length, values, slots)))
            yield _rows(parts)

    return docs.mapInArrow(run, _ROWS)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", window: int = TEMPLATE_WORDS
) -> DataFrame:
    """Pairs of documents and benchmark items that share windows word for word or with
    consistent slots: ``doc_id``, ``item_id``, ``n_windows`` (how many are shared in the
    reading that shares most) and ``verbatim`` (some shared window has equal slot values too).

    Items shorter than ``window`` words must occur whole, those of fewer than
    ``SENTENCE_WORDS`` as a sentence of their own. Null and blank texts match nothing; very
    long texts are read whole; repeated rows count once; rows without an id are left out;
    empty tables give an empty table. Other columns are ignored.
    """
    pick = lambda df, key, body: df.select(F.col(key).cast("long").alias("doc_id"), F.col(body).alias("text")).where("doc_id is not null and text is not null")
    items = stored(_telling(_item_windows(pick(benchmark, item_id, "text"), window)), "item-windows")
    texts = pick(docs, doc_id, text)
    lengths = [r[0] for r in items.select(F.col("at") % 100).distinct().collect()]  # window values at most
    n_keys = items.select("key").distinct().count()
    passes = 1 + n_keys // BLOCK_KEYS
    found = None
    for i in range(passes):
        part = items.select("key").distinct().where(F.pmod("key", F.lit(passes)) == i).toArrow()["key"]
        hits = _document_windows(texts, np.sort(part.to_numpy().view(np.uint64)), lengths)
        if passes > 1:  # so that only one part of the keys is in use at a time
            hits = stored(hits, "document-windows")
        found = hits if found is None else found.union(hits)
    other = items.select(F.col("doc_id").alias("item_id"), F.col("at").alias("item_at"), "key", F.col("slots").alias("item_slots"))
    changed = F.size(F.filter(F.arrays_zip("item_slots", "slots"), lambda pair: pair.item_slots != pair.slots))
    # windows of one occurrence of an item have the same distance between the two texts
    places = (
        found.join(other, "key")
        .where((F.size("slots") == F.size("item_slots")) & (2 * changed <= F.col("item_at") % 100))
        .groupBy("doc_id", "item_id", (F.col("at") - F.floor(F.col("item_at") / 100)).alias("distance"), "reading")
        .agg(
            F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("pairs"),
            F.collect_set("at").alias("windows"),
            F.max(F.col("slots") == F.col("item_slots")).alias("verbatim"),
        )
    )
    consistent = F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item_slots")))
    return (
        places.where(consistent)
        .groupBy("doc_id", "item_id", "reading")
        .agg(F.sum(F.size("windows")).alias("n_windows"), F.max("verbatim").alias("verbatim"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_windows").alias("n_windows"), F.max("verbatim").alias("verbatim"))
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
