"""SentencePiece BPE encoding and decoding in numpy.

The symbols of many words lie in one flat array. In each round every word finds the lowest rank
among its neighbouring pairs, merges the leftmost pairs of that rank, and the array is compacted;
words leave when none of their pairs is in the vocabulary. The ids equal those of the
sentencepiece library for BPE models with identity normalisation and byte fallback.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from curbflow.llm.common import map_rows, read_table, text_slices, tokenizer_file

SPACE = "▁"
NEVER = np.iinfo(np.int32).max


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class PieceTokens:
    """Encodes texts to token ids and back."""

    def __init__(self, path: str, remembered_characters: int = 4_000_000):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(size)]
        self.first_byte = next(i for i in range(size) if model.is_byte(i))
        self.bytes_of = [b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.bytes_of[self.first_byte:self.first_byte + 256] = [bytes([b]) for b in range(256)]

        symbols = {p: i for i, p in enumerate(pieces) if not special[i]}
        scores = {p: model.get_score(i) for p, i in symbols.items()}
        self.size = size
        self.characters = sorted({c for p in scores for c in p})
        for c in self.characters:  # a character may occur in pieces without being one
            symbols.setdefault(c, len(symbols) + size)
        self.symbol_of = np.full(0x110000, -1, np.int32)
        self.symbol_of[[ord(c) for c in self.characters]] = [symbols[c] for c in self.characters]
        self.symbol_of[ord(" ")] = symbols[SPACE]

        levels = {s: rank for rank, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = sorted((symbols[p[:k]] << 32 | symbols[p[k:]], levels[scores[p]], i)
                       for p, i in symbols.items() if len(p) > 1 for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
        self.pair_keys, self.pair_ranks, self.pair_merged = (np.array(x, t) for x, t in zip(zip(*pairs, strict=True), (np.int64, np.int32, np.int32), strict=True))
        self.neighbours = np.array(sorted({ord(a) << 32 | ord(b) for p in scores for a, b in zip(p, p[1:], strict=False)}), np.int64)

        # Pieces that can grow at once to one of no worse rank: their merges must be made one at a time.
        rank_of = np.full(max(symbols.values()) + 1, -1, np.int32)
        rank_of[self.pair_merged] = self.pair_ranks
        self.one_by_one = np.zeros(len(rank_of), bool)
        for side in (self.pair_keys >> 32, self.pair_keys & 0xFFFFFFFF):
            self.one_by_one[side[self.pair_ranks <= rank_of[side]]] = True

        self.remembered_characters = remembered_characters
        self.known: dict[str, list[int]] = {}
        self.known_characters = 0
        longest = max((len(p) for p in scores if not p.strip(SPACE)), default=1)
        whole = self._merge([" " * 2 * longest])[0] == [symbols[SPACE * longest]] * 2
        # Long runs of spaces become pieces of the greatest length from the left, so they can be cut there.
        cut = "" if "\n" in self.characters else "\n"
        self.words = re.compile((f" {{{longest}}}(?= )|" if whole else "") + f" *[^ {cut}]+| +" + (cut and f"|{cut}"))

    def _merge(self, words: list[str]) -> list[list[int]]:
        text = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        starts = np.zeros(len(text), bool)
        ends = np.cumsum([len(w) for w in words])
        starts[0] = True
        starts[ends[:-1]] = True
        # No merge crosses two characters that no piece holds side by side.
        shown = np.where(text == ord(" "), ord(SPACE), text)
        starts[1:] |= ~_found(self.neighbours, shown[:-1] << 32 | shown[1:])[1]

        symbols, place = self.symbol_of[text], np.arange(len(text))
        result = symbols.copy()
        kept = np.ones(len(text), bool)
        part = np.cumsum(starts)
        rank, merged = self._pairs(symbols[:-1], symbols[1:], part[:-1] == part[1:])
        rank, merged = np.append(rank, np.int32(NEVER)), np.append(merged, np.int32(-1))
        while len(symbols):
            begin = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            lowest = np.minimum.reduceat(rank, begin)
            lengths = np.diff(np.r_[begin, len(part)])
            busy = np.repeat(lowest < NEVER, lengths)
            if not busy.all():
                symbols, place, part, rank, merged = (x[busy] for x in (symbols, place, part, rank, merged))
                lengths, lowest = lengths[lowest < NEVER], lowest[lowest < NEVER]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(rank == np.repeat(lowest, lengths))
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(chosen) != 1], np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
            first = np.r_[True, part[chosen[1:]] != part[chosen[:-1]]]
            slow = np.maximum.accumulate(np.where(first, np.arange(len(chosen)), 0))
            chosen = chosen[first | ~self.one_by_one[merged[chosen[slow]]]]

            symbols[chosen] = merged[chosen]
            result[place[chosen]] = symbols[chosen]
            kept[place[chosen + 1]] = False
            stay = np.ones(len(symbols), bool)
            stay[chosen + 1] = False
            touched = np.zeros(len(symbols), bool)
            touched[chosen] = True
            symbols, place, part, rank, merged, touched = (x[stay] for x in (symbols, place, part, rank, merged, touched))
            touched[:-1] |= touched[1:]
            at = np.flatnonzero(touched)
            after = np.minimum(at + 1, len(symbols) - 1)
            rank[at], merged[at] = self._pairs(symbols[at], symbols[after], (after > at) & (part[after] == part[at]))

        left = result[kept]
        ids, shift = left.tolist(), np.r_[0, np.cumsum(kept)][np.r_[0, ends]].tolist()
        encoded = [ids[a:b] for a, b in zip(shift, shift[1:], strict=False)]
        strange = np.flatnonzero((left < 0) | (left >= self.size))  # characters without a piece become their bytes
        shown = np.flatnonzero(kept)
        for k in np.unique(np.searchsorted(shift, strange, side="right") - 1).tolist():
            encoded[k] = [x for i, at in zip(encoded[k], shown[shift[k]:shift[k + 1]].tolist(), strict=True)
                          for x in ([i] if 0 <= i < self.size else [self.first_byte + b for b in chr(text[at]).encode()])]
        return encoded

    def _pairs(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, found = _found(self.pair_keys, left.astype(np.int64) << 32 | right)
        found &= joined & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[at], NEVER).astype(np.int32), np.where(found, self.pair_merged[at], -1).astype(np.int32)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each whole text; an empty text has none."""
        split = [self.words.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if self.known_characters > self.remembered_characters:
            self.known.clear()
            self.known_characters = 0
        if new := list({word for words in split for word in words if word not in self.known}):
            self.known.update(zip(new, self._merge(new), strict=True))
            self.known_characters += sum(map(len, new))
        return [list(chain.from_iterable(map(self.known.__getitem__, words))) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ids: the space put before every text goes, bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def piece_tokens(path: str) -> PieceTokens:
    """The worker's encoder for a model file."""
    return PieceTokens(path)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and the token ids of each whole text; a null text counts as empty."""

    def encode(batch: pa.RecordBatch):
        doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
        for part in text_slices(texts):
            yield {"doc_id": doc_ids[part], "ids": piece_tokens(model_path).encode(texts[part])}

    return map_rows(docs.select("doc_id", "text"), encode, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of ids and the SHA-256 of the ids and of the text decoded from them.

    Ids are hashed as decimal numbers joined by commas. Null and empty texts have no ids and decode
    to an empty text.
    """

    def digest(batch: pa.RecordBatch):
        tokens = piece_tokens(model_path)
        names = [str(i) for i in range(tokens.size)]
        doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for part in text_slices(texts):
            rows = [(len(ids), sha(",".join(map(names.__getitem__, ids))), sha(tokens.decode(ids))) for ids in tokens.encode(texts[part])]
            yield {"doc_id": doc_ids[part]} | dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), map(list, zip(*rows, strict=True)), strict=True))

    return map_rows(docs.select("doc_id", "text"), digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents' SentencePiece ids and of the texts decoded from them."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
