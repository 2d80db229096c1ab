"""Encode and decode texts with SentencePiece models, on the faster tokenizers library.

The model file is a protobuf message.  Its pieces, scores and settings are read from it directly and
rebuilt as a tokenizer: the normaliser with its white-space marker, the unigram scores or the merges
that byte-pair scores imply, and byte fallback for characters outside the vocabulary.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger.session import configure
from tubeledger.sources.tables import read_table

MARK = "▁"  # stands for a space in pieces
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
KNOWN_PARTS = 100_000
GROUP_CHARS = 1 << 18
TEXTS_AT_ONCE = 64


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protobuf message; nested messages and text stay bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at:at + size]
            at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, kind
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    add_space: bool = True
    squeeze_spaces: bool = True


def read_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for number, value in fields(data):
        if number == 1:
            piece = dict(fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(fields(value))
            model.character_map = rules.get(2, b"")
            model.add_space, model.squeeze_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    return model


def merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best scores first."""
    score = {text: s for text, s, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
    place = {text: i for i, (text, _, _) in enumerate(model.pieces)}
    found = [(-s, place[text], text[:i], text[i:]) for text, s in score.items() for i in range(1, len(text))
             if text[:i] in score and text[i:] in score]
    return [(left, right) for _, _, left, right in sorted(found)]


class Pieces:
    """Encodes and decodes as the model says.

    Pieces hold the white-space marker only at their start, unless a model says otherwise, so a text can
    be cut before every space and each different part needs encoding once.  The tokenizers library
    encodes the parts not met before, many at a time.
    """

    def __init__(self, model: PieceModel):
        from tokenizers import Tokenizer, models, normalizers

        texts = [text for text, _, _ in model.pieces]
        unknown = next((i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN), 0)
        if model.kind == BPE:
            core = models.BPE({text: i for i, text in enumerate(texts)}, merges(model), unk_token=texts[unknown],
                              fuse_unk=True, byte_fallback=model.byte_fallback)
        elif model.kind == UNIGRAM:
            core = models.Unigram([(text, score) for text, score, _ in model.pieces], unknown, model.byte_fallback)
        else:
            raise ValueError(f"only unigram and byte-pair models can be rebuilt, not kind {model.kind}")
        self.model, self.core, self.known = model, Tokenizer(core), {}
        self.characters = normalizers.Precompiled(model.character_map).normalize_str if model.character_map else str
        whole = any(MARK in text.lstrip(MARK) for text, _, kind in model.pieces if kind == NORMAL)
        self.parts = re.compile(".+" if whole else f"{MARK}*[^{MARK}]+|{MARK}+", re.DOTALL).findall
        self.bytes = [bytes([int(text[1:-1], 16)]) if kind == BYTE else b"" if kind == CONTROL
                      else text.replace(MARK, " ").encode() for text, _, kind in model.pieces]

    def normalised(self, text: str) -> str:
        text = self.characters(text)
        if self.model.squeeze_spaces:
            text = re.sub(" +", " ", text).strip(" ")
        return (MARK if self.model.add_space and text else "") + text.replace(" ", MARK)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        out, at = [], 0
        while at < len(texts):
            group, chars = [], 0
            while at < len(texts) and chars < GROUP_CHARS:
                group.append(self.parts(self.normalised(texts[at])))
                chars += len(texts[at])
                at += 1
            if len(self.known) > KNOWN_PARTS:
                self.known = {}
            new = list(set(chain.from_iterable(group)).difference(self.known))
            for part, found in zip(new, self.core.encode_batch_fast(new, add_special_tokens=False), strict=True):
                self.known[part] = np.array(found.ids, np.int32).tobytes()
            out += [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32) for parts in group]
        return out

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.model.add_space and text[:1] == " " else text


def pieces(data: bytes) -> Pieces:
    """The tokenizer of a model file's content.  Each task builds its own, so that an idle process holds none."""
    return Pieces(read_model(data))


def differing(texts: list[str], data: bytes) -> list[str]:
    """The texts that the original library encodes in another way."""
    from sentencepiece import SentencePieceProcessor

    wanted = SentencePieceProcessor(model_proto=data).encode(texts)
    return [text for text, a, b in zip(texts, wanted, pieces(data).encode(texts), strict=True) if a != b.tolist()]


def model_bytes(path: str | None = None) -> bytes:
    """A model file's content, read where the job is started; tasks get it with their code."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _encoded(texts: pa.Array, tokenizer: Pieces) -> pa.Array:
    values = texts.to_pylist()
    ids = tokenizer.encode([v or "" for v in values])
    same = [None if v is None else v == tokenizer.decode(i) for v, i in zip(values, ids, strict=True)]
    ends = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32), mask=np.array([*(v is None for v in values), False]))
    tokens = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
    return pa.StructArray.from_arrays([tokens, pa.array(same, pa.bool_())], ["tokens", "restored"])


def encode_batches(batches: Iterator[pa.Array], data: bytes) -> Iterator[pa.Array]:
    """What ``encoded`` does in each task.

    Executors run one task a core, so more threads would only add memory; and what Arrow keeps for later
    batches is given back after each one.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    pa.default_memory_pool().release_unused()
    tokenizer = pieces(data)
    for texts in batches:
        yield pa.concat_arrays([_encoded(texts.slice(at, TEXTS_AT_ONCE), tokenizer)
                                for at in range(0, max(len(texts), 1), TEXTS_AT_ONCE)])
        pa.default_memory_pool().release_unused()


def encoded(text: Column | str, data: bytes) -> Column:
    """A struct column of a text's piece ids, ``tokens``, and ``restored``: whether decoding them gives
    the text back.  A null text gives nulls, an empty one no pieces.  Whole texts are encoded."""
    @F.arrow_udf("tokens array<int>, restored boolean")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_batches(batches, data)

    return run(text)


def decoded(tokens: Column | str, data: bytes) -> Column:
    """The text of a column of piece ids; null for null."""
    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = pieces(data)
        for ids in batches:
            yield pa.array([None if not v.is_valid else tokenizer.decode(v.values.to_numpy()) for v in ids], pa.string())

    return run(tokens)


def encode_documents(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document's whole text, and whether they decode to the same text."""
    configure(spark)
    rows = read_table(spark, base_dir, "documents").select("doc_id", encoded("text", model_bytes(model_path)).alias("x"))
    return rows.select("doc_id", F.size("x.tokens").alias("n_tokens"), "x.tokens", "x.restored")
