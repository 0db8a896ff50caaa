"""Encode texts with a SentencePiece BPE model, and decode ids, in vectorised merge rounds.

Merges never cross from a word to the space before the next one, so each word (with the
spaces before it) is encoded once per worker and remembered.
"""

from __future__ import annotations

import re
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.frames import by_batch
from sparkmart.llm.merges import MergeTable, WordEncoder, cut_bytes

SPACE = "▁"
_UNITS = re.compile(" +[^ ]*")


def split_words(text: str) -> list[str]:
    """The parts of a text that encode independently, each without its first space mark."""
    if not text:
        return []
    if SPACE in text:
        text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " ":
        return [unit[1:] for unit in _UNITS.findall(" " + text)]
    return text.split(" ")


class PieceModel(WordEncoder):
    """A SentencePiece BPE model with byte fallback as numpy tables."""

    def __init__(self, path: str):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=path)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in range(size)]
        byte = [library.is_byte(i) for i in range(size)]
        self.size = size
        self.byte_ids = np.zeros(256, np.int64)
        ids: dict[str, int] = {}
        surface = [b""] * size
        for i, piece in enumerate(pieces):
            if byte[i]:
                self.byte_ids[int(piece[3:5], 16)] = i
                surface[i] = bytes([int(piece[3:5], 16)])
            elif not special[i]:
                if re.search(f"[^{SPACE}]{SPACE}", piece):
                    raise ValueError("pieces that span words aren't supported")
                ids[piece] = i
                surface[i] = piece.replace(SPACE, " ").encode()
            elif library.is_unknown(i):
                surface[i] = " ⁇ ".encode()
        self.lone_space = ids[SPACE]
        # Characters that are no piece keep a symbol of their own, past the last id.
        self.char_ids = np.arange(0x110000, dtype=np.int64) + size
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        symbol = lambda part: ids.get(part, self.char_ids[ord(part)] if len(part) == 1 else None)
        rows = []
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    rows.append((left, right, -library.get_score(i), i))
        left, right, cost, merged = np.array(rows).T
        _, rank = np.unique(cost, return_inverse=True)
        self.table = MergeTable(left.astype(np.int64), right.astype(np.int64), rank.astype(np.int64), merged.astype(np.int64))
        self.surface_length = np.array([len(x) for x in surface], np.int64)
        self.surface_start = np.r_[0, np.cumsum(self.surface_length)[:-1]]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.starts_with_space = np.array([x[:1] == b" " and not special[i] and not byte[i] for i, x in enumerate(surface)])

    def split(self, text: str) -> list[str]:
        return split_words(text)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids (little-endian int32) of each word, given as :func:`split_words` cuts them."""
        marked = [SPACE + word.replace(" ", SPACE) for word in words]
        chars = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, counts = self.table.merge(self.char_ids[chars], np.array([len(x) for x in marked]))
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):
            spelled = [chr(c).encode("utf-8", "surrogatepass") for c in symbols[unknown] - self.size]
            sizes = np.ones(len(symbols), np.int64)
            sizes[unknown] = [len(x) for x in spelled]
            owner = np.repeat(np.arange(len(counts)), counts)
            counts = np.bincount(np.repeat(owner, sizes), minlength=len(counts))
            was_unknown = np.repeat(symbols >= self.size, sizes)
            symbols = np.repeat(symbols, sizes)
            symbols[was_unknown] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return cut_bytes(symbols, counts)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Texts of id sequences laid one after another; the mark that encoding put first is dropped."""
        size = self.surface_length[ids]
        start = self.surface_start[ids]
        first = (np.cumsum(lengths) - lengths)[lengths > 0]
        drop = first[self.starts_with_space[ids[first]]]
        size[drop] -= 1
        start[drop] += 1
        before = np.cumsum(size) - size
        data = self.surface[np.repeat(start - before, size) + np.arange(int(size.sum()))].tobytes()
        ends = np.r_[0, np.cumsum(size)][np.cumsum(lengths)].tolist()
        return [_text(data[a:b]) for a, b in zip([0, *ends], ends)]


def _text(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:  # ids that don't come from a text: one replacement mark for each stray byte
        out, at = [], 0
        while at < len(data):
            for n in (1, 2, 3, 4):
                try:
                    out.append(data[at : at + n].decode())
                    at += n
                    break
                except UnicodeDecodeError:
                    pass
            else:
                out.append("�")
                at += 1
        return "".join(out)


_MODELS: dict[str, PieceModel] = {}


def load_model(path: str) -> PieceModel:
    """The model at a path, read once per worker process."""
    if path not in _MODELS:
        _MODELS[path] = PieceModel(path)
    return _MODELS[path]


def encode_pieces(texts: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids array<int>`` of every row's whole text; null and empty texts have no ids.

    ``model`` is the path of a SentencePiece BPE model that every executor can open. Repeated
    rows and keys stay; other columns are ignored.
    """
    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = load_model(model).encode(batch.column(1).to_pylist())
        ends = np.r_[0, np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)].astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), np.int32))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], names=[key, "ids"])

    schema = texts.select(F.col(key), F.array(F.lit(0)).alias("ids")).schema
    return by_batch(texts.select(key, text), encode, schema)


def decode_pieces(encoded: DataFrame, model: str, key: str = "doc_id") -> DataFrame:
    """Adds ``text`` to rows of ``key`` and ``ids``: what the ids spell; empty for null or no ids."""
    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column(1)
        lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        texts = load_model(model).decode(ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64), lengths)
        return pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(texts, pa.string())], names=[key, "ids", "text"])

    schema = encoded.select(F.col(key), F.col("ids"), F.lit("").alias("text")).schema
    return by_batch(encoded.select(key, "ids"), decode, schema)
