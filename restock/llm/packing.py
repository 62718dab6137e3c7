"""Token ids packed into 64-bit words (Simple-8b), in files that decode by block.

A word's top four bits select how many ids it holds and how wide each is; the
other 60 bits hold the ids.  An id that needs more than 60 bits follows a word
with the escape selector as a raw word.  Every document starts a new block,
and long documents start one every ``BLOCK`` ids; the file's directory has
each block's first word, so any block decodes alone with array operations.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.llm import files
from restock.session import Workspace

#: (ids per word, bits per id) of selectors 1 to 14; selector 0 escapes.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12),
           (4, 15), (3, 20), (2, 30), (1, 60))
BLOCK = 65_536
#: Ids per reading task.
TASK_TOKENS = 16_000_000
#: Texts whose words are looked up together: many of their words are the same.
CODED_TEXTS = 512
#: New words after which a worker forgets those that it has not met since the last time.
CACHED_WORDS = 100_000


def encode(ids: np.ndarray, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned ids into words, as many per word as fit.

    ``blocks`` holds the first id of each block (default: one block); no word
    holds ids of two blocks.  Returns the words and each block's first word.
    """
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    blocks = np.zeros(1, np.int64) if blocks is None else np.asarray(blocks)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(blocks), np.int64)
    room = np.repeat(np.append(blocks[1:], n), np.diff(np.append(blocks, n))) - np.arange(n)
    # the densest layout that fits at each position; only where one fits can a denser one fit
    choice = np.zeros(n, np.uint8)
    largest = int(ids.max())
    narrow = ids.astype(np.min_scalar_type(largest))
    fitting = np.arange(n)
    for selector in range(len(LAYOUTS), 0, -1):
        count, bits = LAYOUTS[selector - 1]
        fitting = fitting[room[fitting] >= count]
        if not len(fitting):
            break
        if largest >> bits:
            wide = np.concatenate([np.zeros(1, np.int32), np.cumsum(narrow >> narrow.dtype.type(bits) != 0, dtype=np.int32)])
            fitting = fitting[wide[fitting + count] == wide[fitting]]
        choice[fitting] = selector
    step = np.array([1, *(count for count, _ in LAYOUTS)])[choice].tolist()
    at, starts = 0, []
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts)
    selectors = choice[starts]
    escaped = selectors == 0
    place = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    words[place] = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        own = selectors == selector
        if selector == 0:
            words[place[own] + 1] = ids[starts[own]]
            continue
        count, bits = LAYOUTS[selector - 1]
        first, packed = starts[own], words[place[own]]
        for k in range(count):
            packed |= ids[first + k] << np.uint64(k * bits)
        words[place[own]] = packed
    return words, np.append(place, len(words))[np.searchsorted(starts, blocks)]


def decode(words: np.ndarray) -> np.ndarray:
    """The ids of whole blocks, unpacked one selector at a time."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    if (selectors == 0).any():
        at = 0
        zero = np.flatnonzero(selectors == 0)
        while at < len(zero):  # the word after an escape is data, whatever it looks like
            raw[zero[at] + 1] = True
            at = int(np.searchsorted(zero, zero[at] + 2))
    counts = np.array([0, *(count for count, _ in LAYOUTS), 0])[selectors]
    counts[raw] = 1
    ends = np.cumsum(counts)
    ids = np.empty(int(ends[-1]) if len(words) else 0, np.uint64)
    starts = ends - counts
    ids[starts[raw]] = words[raw]
    for selector in range(1, len(LAYOUTS) + 1):
        own = (selectors == selector) & ~raw
        if own.any():
            count, bits = LAYOUTS[selector - 1]
            shifts = (np.arange(count) * bits).astype(np.uint64)
            ids[starts[own, None] + np.arange(count)] = (
                words[own, None] >> shifts & np.uint64((1 << bits) - 1))
    return ids


def _as_bytes(words: pa.Array) -> list[bytes]:
    return words.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()      # much faster than to_pylist


class WordTokenizer:
    """Token ids of texts, remembering the ids of words seen before.

    The tokenizer must split on white space and drop it, so that a text's ids
    are those of its words in turn; this is checked on every task's first
    text.  ASCII white space separates words here; the tokenizer splits the
    rest itself.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = self._latin_letters()
        self.latin = re.compile(f"[{''.join(map(chr, self.letters))}]+").fullmatch
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _latin_letters(self) -> dict[int, str]:
        """What the tokenizer's model gets for each Latin letter, for letters that stay one piece."""
        normalizer, splitter, letters = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, {}
        for letter in filter(str.isalpha, map(chr, range(ord("a"), 0x250))):
            pieces = splitter.pre_tokenize_str(normalizer.normalize_str(letter))
            if len(pieces) == 1:
                letters[ord(letter)] = pieces[0][0]
        return letters

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _recall(self, word: bytes) -> bytes | None:
        """The remembered ids of a word; those of an older one are remembered again."""
        if (ids := self.known.get(word)) is None and (ids := self.older.get(word)) is not None:
            self.known[word] = ids
        return ids

    def _ids(self, words: pa.Array) -> list[bytes]:
        """The ids of each of these different words; new ones are coded.

        The tokenizer's normalizer and splitter change each Latin letter on its
        own, and lower-case ASCII letters not at all, so words of such letters
        go to its model directly.  Punctuation that ends them is coded apart and
        not remembered with them, so that far fewer words fill the memory.
        """
        stems, tokenize = pc.utf8_rtrim(words, characters=string.punctuation).dictionary_encode(), self.tokenizer.model.tokenize
        different = _as_bytes(stems.dictionary)
        of_stem = [*map(self.known.get, different)]
        for at in [at for at, ids in enumerate(of_stem) if ids is None]:
            stem = different[at]
            letters = stem.decode()
            if self.latin(letters) and (ids := self._recall(stem)) is None:
                if not stem.isascii():
                    letters = letters.translate(self.letters)
                ids = self.known[stem] = array("I", [t.id for t in tokenize(letters)]).tobytes()
            elif not self.latin(letters):
                ids = None
            of_stem[at] = ids
        of_word = stems.indices.to_numpy()
        found = [*map(of_stem.__getitem__, of_word.tolist())]
        lengths = np.fromiter(map(len, different), np.int64, len(different))
        longer = pc.binary_length(words).to_numpy() > lengths[of_word]
        unfinished = np.flatnonzero(longer | np.array([ids is None for ids in of_stem], bool)[of_word])
        rest = [word if found[at] is None else word[length:] for at, word, length in zip(
            unfinished.tolist(), _as_bytes(words.take(pa.array(unfinished))), lengths[of_word[unfinished]].tolist())]
        new = [word for word in set(rest) if self._recall(word + b" ") is None]
        for low in range(0, len(new), 200):
            self._code(new[low:low + 200])
        for at, word in zip(unfinished.tolist(), rest):
            found[at] = (found[at] or b"") + self.known[word + b" "]
        return found

    def _code(self, words: list[bytes]) -> None:
        """Code many words as one text, and tell their ids apart by where each token starts.

        They are remembered with a space, which tells them from words of Latin letters.
        """
        text = [w.decode() for w in words]
        coded = self.tokenizer.encode(" ".join(text), add_special_tokens=False)
        ends = np.cumsum([len(w) + 1 for w in text])
        cuts = np.searchsorted([start for start, _ in coded.offsets], ends).tolist()
        ids = np.array(coded.ids, np.uint32).tobytes()
        self.known.update((w + b" ", ids[4 * a:4 * b]) for w, a, b in zip(words, [0, *cuts], cuts))

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        data = [text.encode("utf-8", "replace") for text in texts]
        split = pc.ascii_split_whitespace(pa.array([d if b"<|" in d else d.lower() for d in data], pa.large_string()))
        words = split.flatten().dictionary_encode()
        if len(self.known) > CACHED_WORDS:
            self.older, self.known = self.known, {}
        ids = self._ids(words.dictionary)
        # the ids of each different word stand once in ``flat``; every word of a text copies its own from there
        flat, lengths = np.frombuffer(b"".join(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, of_words, cuts = lengths.cumsum() - lengths, words.indices.to_numpy(), split.offsets.to_pylist()
        for first, end in zip(cuts, cuts[1:]):
            of_word = of_words[first:end]
            n = lengths[of_word]
            ends = n.cumsum()
            yield flat[np.repeat(starts[of_word] - ends + n, n) + np.arange(n.sum())]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenize ``docs`` in ascending doc_id order into packed files.

    Each task writes one file: the words of its documents one after another.
    Returns the directory, one row per document: file, shard (files in
    order), place in the file, doc_id, n_tokens and the blocks' first words.
    Null texts are empty; every document ends with ``end_id``.  Rows with a
    null doc_id come first; rows that repeat one are all written.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, path, stream, words, place = TaskContext.get().partitionId(), None, None, 0, 0
        ids_of = _tokenizer(tokenizer)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                if low % CODED_TEXTS == 0:
                    texts = [t or "" for t in batch.column(1).slice(low, CODED_TEXTS).to_pylist()]
                    if stream is None:
                        if not np.array_equal(next(ids_of(texts[:1])), ids_of.whole(texts[0])):
                            raise ValueError("this tokenizer does not code words independently")
                        path, stream = files.create(folder, ".s8b")
                    coded = ids_of(texts)
                rows = []
                ids = [np.append(i, np.uint32(end_id)) for i in islice(coded, part.num_rows)]
                ends = np.cumsum([len(i) for i in ids]).tolist()
                blocks = [list(range(a, b, BLOCK)) for a, b in zip([0, *ends], ends)]
                packed, first = encode(np.concatenate(ids), np.concatenate(blocks))
                stream.write(packed.astype("<u8").tobytes())
                first = (first + words).tolist()
                words += len(packed)
                for doc_id, own, own_blocks in zip(part.column(0).to_pylist(), ids, blocks):
                    starts, first = first[:len(own_blocks)], first[len(own_blocks):]
                    rows.append({"file": path, "shard": shard, "place": place, "doc_id": doc_id, "n_tokens": len(own),
                                 "blocks": starts, "end_word": first[0] if first else words})
                    place += 1
                yield pa.RecordBatch.from_pylist(rows, _DIRECTORY)
        if stream is not None:
            stream.close()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write, "file string, shard int, place long, doc_id long, n_tokens long, blocks array<long>, end_word long")


_DIRECTORY = pa.schema([("file", pa.string()), ("shard", pa.int32()), ("place", pa.int64()),
                        ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("blocks", pa.list_(pa.int64())),
                        ("end_word", pa.int64())])


def _decoded(source, rows: list[dict]) -> list[dict]:
    """The ids of documents that follow each other in a file."""
    first, end = rows[0]["blocks"][0], rows[-1]["end_word"]
    ids = decode(np.frombuffer(source.read_at((end - first) * 8, first * 8), "<u8")).astype("<u4").tobytes()
    ends = np.cumsum([4 * row["n_tokens"] for row in rows]).tolist()
    return [{"shard": row["shard"], "place": row["place"], "doc_id": row["doc_id"], "ids": ids[a:b]}
            for row, a, b in zip(rows, [0, *ends], ends)]


def read_tokens(directory: DataFrame) -> DataFrame:
    """Token ids of the directory's documents, decoded from the files:
    shard, place, doc_id, ids (little-endian unsigned 32-bit, as binary)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, part in groupby(batch.to_pylist(), itemgetter("file")):
                part = list(part)
                with files.open_ranges(path) as source:
                    for low in range(0, len(part), 256):
                        rows = part[low:low + 256]
                        # documents that follow each other in the file are read and decoded at once
                        cuts = [i for i in range(1, len(rows)) if rows[i]["blocks"][0] != rows[i - 1]["end_word"]]
                        for a, b in zip([0, *cuts], [*cuts, len(rows)]):
                            yield pa.RecordBatch.from_pylist(_decoded(source, rows[a:b]), _TOKENS)

    # by ids to decode: the directory itself is so small that Spark would use few tasks
    tokens = directory.agg(F.sum("n_tokens")).first()[0] or 0
    return directory.repartitionByRange(1 + tokens // TASK_TOKENS, "shard", "place").sortWithinPartitions("shard", "place").mapInArrow(
        read, "shard int, place long, doc_id long, ids binary")


_TOKENS = pa.schema([("shard", pa.int32()), ("place", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary())])


def token_starts(directory: DataFrame) -> DataFrame:
    """(shard, place, start): the number of ids in all documents before each.

    Totals per shard give every shard's start; inside a shard the running
    sum starts from there.
    """
    shards = directory.groupBy("shard").agg(F.sum("n_tokens").alias("total")).withColumn(
        "shard_start", F.coalesce(F.sum("total").over(
            Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inside = F.coalesce(F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return directory.select("shard", "place", inside.alias("inside")).join(
        shards.select("shard", "shard_start"), "shard").select(
        "shard", "place", (F.col("inside") + F.col("shard_start")).alias("start"))


def token_file_digests(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as packed token files and describe what the files hold.

    One row per document, computed from the decoded ids: doc_id, start,
    n_tokens and ids_crc32.
    """
    ws = Workspace(docs.sparkSession, name="tokens")
    directory = ws.write(write_tokens(docs, ws.table_path("files"), tokenizer, end_id), "directory")

    read = read_tokens(directory).select(
        "shard", "place", "doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return read.join(token_starts(directory), ["shard", "place"]).select(
        "doc_id", "start", "n_tokens", "ids_crc32")
