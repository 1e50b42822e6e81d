"""Encoding and decoding with SentencePiece models, run by the tokenizers library.

The model file is a protobuf message.  From it the normaliser, the marker for
spaces, the vocabulary with its scores, and the byte fallback are rebuilt as a
tokenizers pipeline, which encodes a batch of texts on several threads.
"""

from __future__ import annotations

import functools
import os
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer, decoders, models, normalizers

from sparestock.llm.tables import add_columns

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Texts given to the library at a time.
BATCH_TEXTS = 128
# Threads of the library in each Python worker.
THREADS = "2"
# Texts with odd spacing, scripts and symbols, on which every loaded model must agree with SentencePiece.
PARITY_TEXTS = (
    "",
    " ",
    "plain words, twice: plain words",
    "  two  spaces   three\tand\na tab ",
    f"a marker {SPACE}{SPACE} in the text{SPACE}",
    "<s> </s> <unk> <0x0A> as text",
    "ÀÉîøü ñandú straße ЖЗИ 漢字かな العربية हिन्दी 🙂🙃 ​﻿\x00\x7f",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa 0000000000000000 ---------------- !!!!!!!",
)


class ParityError(ValueError):
    """The rebuilt pipeline encodes or decodes a text otherwise than SentencePiece."""


def _merges(scores: dict[str, float], numbers: dict[str, int]) -> list[tuple[str, str]]:
    """Pairs of pieces that make another piece, best score first."""
    pairs = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                pairs.append((-score, numbers[piece], numbers[left], numbers[right], left, right))
    return [pair[4:] for pair in sorted(pairs)]


def _model(proto, scores: dict[str, float], numbers: dict[str, int]):
    spec = proto.trainer_spec
    if spec.model_type == spec.UNIGRAM:
        pieces = [(p.piece, p.score) for p in proto.pieces]
        return models.Unigram(pieces, unk_id=spec.unk_id, byte_fallback=spec.byte_fallback)
    if spec.model_type == spec.BPE:
        unknown = proto.pieces[spec.unk_id].piece
        merges = _merges(scores, numbers)
        return models.BPE(numbers, merges, unk_token=unknown, fuse_unk=True, byte_fallback=spec.byte_fallback)
    raise ValueError("only unigram and BPE models can be rebuilt")


class Codec:
    """Encodes and decodes batches of texts as a serialized SentencePiece model does."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        numbers = {p.piece: i for i, p in enumerate(proto.pieces)}
        scores = {p.piece: p.score for p in proto.pieces if p.type == p.NORMAL}
        self.tokenizer = Tokenizer(_model(proto, scores, numbers))

        self.rules = proto.normalizer_spec
        charsmap = self.rules.precompiled_charsmap
        self.characters = normalizers.Precompiled(charsmap) if charsmap else None
        self.tokenizer.decoder = decoders.Sequence([decoders.ByteFallback(), decoders.Fuse()])

    def normalize(self, text: str) -> str:
        """The text as the model sees it: characters mapped, and spaces as markers, one of them in front."""
        if self.characters:
            text = self.characters.normalize_str(text)
        if self.rules.remove_extra_whitespaces:
            text = re.sub(" {2,}", " ", text.strip(" "))
        return (SPACE * self.rules.add_dummy_prefix + text).replace(" ", SPACE) if text else ""

    def encode(self, texts: list[str]) -> list[list[int]]:
        texts = [self.normalize(text) for text in texts]
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        texts = (text.replace(SPACE, " ") for text in self.tokenizer.decode_batch(ids, skip_special_tokens=False))
        return [text.removeprefix(" ") if self.rules.add_dummy_prefix else text for text in texts]


def check_parity(codec: Codec, reference: sentencepiece.SentencePieceProcessor, texts) -> None:
    """Raise ParityError unless both give the same ids, and the same text back."""
    for text, ids in zip(texts, codec.encode(list(texts))):
        if ids != reference.encode(text) or codec.decode([ids])[0] != reference.decode(ids):
            raise ParityError(f"the rebuilt model differs from SentencePiece on {text[:80]!r}")


@functools.lru_cache(maxsize=2)
def load_codec(model: bytes) -> Codec:
    """Build the pipeline once per process and verify it on PARITY_TEXTS."""
    os.environ.setdefault("RAYON_NUM_THREADS", THREADS)
    codec = Codec(model)
    check_parity(codec, sentencepiece.SentencePieceProcessor(model_proto=model), PARITY_TEXTS)
    return codec


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``; without one, MODEL_FILE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


_IDS = pa.list_(pa.int32())


def _encode(model: bytes, batch: pa.RecordBatch) -> list[list[int]]:
    return load_codec(model).encode([text or "" for text in batch.column("text").to_pylist()])


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of ``text``, as the last column.

    A null or empty text has no ids.  Special tokens spelled out in a text are
    ordinary text.  A column named ``token_ids`` is replaced; others stay.
    """
    return add_columns(docs, "token_ids array<int>", lambda batch: [pa.array(_encode(model, batch), _IDS)], BATCH_TEXTS)


def decode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``decoded``, the text that ``token_ids`` give, as the last column; null ids give an empty text."""

    def decode(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(load_codec(model).decode([ids or [] for ids in batch.column("token_ids").to_pylist()]), pa.string())]

    return add_columns(docs, "decoded string", decode, BATCH_TEXTS)


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, made in one pass."""

    def there_and_back(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = _encode(model, batch)
        return [pa.array(ids, _IDS), pa.array(load_codec(model).decode(ids), pa.string())]

    return add_columns(docs, "token_ids array<int>, decoded string", there_and_back, BATCH_TEXTS)
