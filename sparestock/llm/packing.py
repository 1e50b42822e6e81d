"""Packing tokenized documents into training sequences of a fixed length.

Texts are tokenized in small batches, and each worker remembers the ids of the
words that it has seen.  Documents longer than a sequence are cut into pieces.
The pieces are dealt at random into shards of bounded size, and each shard is
packed by best-fit decreasing: from the longest piece to the shortest, each goes
where the least room is left over.  A shard leaves about one sequence unfilled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparestock.llm.tables import keep

SEQUENCE_TOKENS = 2048
# The id that ends each document.
END = 0
SHARD_PIECES = 8192
# Words whose ids a worker remembers, at about 200 bytes each.
HELD_WORDS = 1 << 20
# Texts tokenized at a time.
BATCH_TEXTS = 256
# New words tokenized as one text, which takes less time than a text for each, and what stands between them.
JOINED_WORDS = 64
_BETWEEN = b"\x00"
_ENDING = re.compile(rb"(.*[A-Za-z0-9])([.,;:!?]+)", re.DOTALL)
# Made-up texts that show whether a tokenizer treats words apart from each other.
_PROBES = ["It's  the\tcat's\n10,5 cats: don't!", "Ça va?? (Très) bien... été́\xa0x 　東京 á \x1c. b-c;", "I'LL 3rd,. \U0001f600!? .a"]


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Token ids of texts, as bytes of little-endian unsigned 32-bit numbers.

    If the tokenizer drops white space and treats words apart, as it does on a
    few odd texts, then each distinct word is tokenized once as long as it is remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.held: dict[bytes, bytes] = {}
        self.between = self._whole([_BETWEEN])[0]
        probes = [text.encode() for text in _PROBES]
        self.by_word = list(self._by_word(probes)) == self._whole(probes)

    def _whole(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace") for text in texts], add_special_tokens=False)
        return [np.array(one.ids, dtype="<u4").tobytes() for one in found]

    def _apart(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each of ``words``, none of which has white space."""
        groups = [words[first : first + JOINED_WORDS] for first in range(0, len(words), JOINED_WORDS)]
        for group, ids in zip(groups, self._whole([(b" " + _BETWEEN + b" ").join(group) for group in groups])):
            ends = []
            if len(self.between) == 4:
                ends = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.between, "<u4"))).tolist()
            if len(ends) == len(group) - 1:
                yield from (ids[start:end] for start, end in zip([0, *(end + 4 for end in ends)], [*ends, len(ids)]))
            else:
                # A word has the separator in it, or the tokenizer has no id for it.
                yield from self._whole(group)

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of ``words``; of a word with punctuation at its end, both parts are looked up."""
        ending = {word: match.groups() for word in words if (match := _ENDING.fullmatch(word))}
        new = [word for word in (words - ending.keys()).union(*ending.values()) if word not in self.held]
        self.held.update(zip(new, self._apart(new)))
        self.held.update({word: self.held[stem] + self.held[end] for word, (stem, end) in ending.items()})

    def _by_word(self, texts: list[bytes]) -> Iterator[bytes]:
        if len(self.held) > HELD_WORDS:
            self.held.clear()
        split = [text.split() for text in texts]
        words = list(chain.from_iterable(split))
        ids = list(map(self.held.get, words))
        # Taking all remembered words from a set would go through each of them for every batch.
        new = [place for place, own in enumerate(ids) if own is None]
        self._learn({words[place] for place in new})
        for place in new:
            ids[place] = self.held[words[place]]
        in_turn = iter(ids)
        return (b"".join(islice(in_turn, len(own))) for own in split)

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        texts = [text or b"" for text in texts]
        return iter(self._by_word(texts) if self.by_word else self._whole(texts))


_encoders: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    """The encoder of this worker, which serves all its tasks."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = Encoder(path)
    return _encoders[path]


def token_pieces(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the token ids of each row of ``docs`` (``doc_id, text``), cut where a sequence is full.

    Every document ends with the id ``END``, so a null or empty text is one
    piece of one token.  ``start`` counts the document's ids before the piece,
    and ``ids`` holds its own as little-endian unsigned 32-bit numbers.
    Repeated rows give repeated pieces.
    """
    path = tokenizer or default_tokenizer()
    end = np.array([END], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(first, BATCH_TEXTS)
                rows, pieces, ids = [], [], []
                for row, own in enumerate(encoder.encode(batch.column("text").to_pylist())):
                    own += end
                    parts = range(0, len(own), 4 * size)
                    rows += [row] * len(parts)
                    pieces += range(len(parts))
                    ids += [own[at : at + 4 * size] for at in parts]
                piece = np.array(pieces, dtype=np.int32)
                lengths = pa.array([len(part) // 4 for part in ids], pa.int64())
                columns = [batch.column("doc_id").take(pa.array(rows)), pa.array(piece), pa.array(piece.astype(np.int64) * size), lengths, pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class OpenSequences:
    """Sequences by the room left in them, under a segment tree that counts them over ranges of room."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the sequence with the least room that holds ``length``, and say how much room it has."""
        counts, node = self.counts, length + self.leaves
        if not counts[node]:
            # Up to the first range of more room that is not empty, and down to its least room.
            while node > 1 and (node & 1 or not counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: Iterator[int], size: int) -> Iterator[tuple[int, int]]:
    """A sequence number and the offset in it for each length; they should come in decreasing order."""
    room_left, made = OpenSequences(size), 0
    for length in lengths:
        if (found := room_left.take_tightest(length)) is None:
            found, made = (made, size), made + 1
        sequence, room = found
        yield sequence, size - room
        if room > length:
            room_left.add(sequence, room - length)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` where each one lies; these replace columns of such names.

    ``length`` must lie between 1 and ``size``.  Pieces fill each sequence
    without gaps from 0.  Repeated rows are packed one by one, and no rows need no sequence.
    """
    pieces = keep(pieces.drop("sequence_id", "offset"), "pieces")
    shards = pieces.count() // SHARD_PIECES + 1
    packed = T.StructType([*pieces.schema.fields, *T.StructType.fromDDL("sequence_id long, offset long").fields])

    def pack_shard(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.drop(columns="_shard").sort_values("length", ascending=False, kind="stable", ignore_index=True)
        places = np.array(list(best_fit(shard["length"].tolist(), size)), dtype=np.int64)
        return shard.assign(sequence_id=(key[0] << 32) + places[:, 0], offset=places[:, 1])

    # Dealt by row number, so that repeated rows do not meet in one shard.
    shard = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).alias("_shard")
    return pieces.select("*", shard).groupBy("_shard").applyInPandas(pack_shard, packed)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids`` from packed pieces: the token ids of each whole sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
