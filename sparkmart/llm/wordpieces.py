"""Encode texts with a lower-casing byte-pair tokenizer whose tokens mark the ends of words.

The merges run in numpy for words of Latin letters, digits and signs. Any other word goes
to the tokenizers library, so all ids are the library's.
"""

from __future__ import annotations

import json
import re

import numpy as np

from sparkmart.llm.merges import MergeTable, WordEncoder, cut_bytes

_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]*")
_PARTS = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
_END = "</w>"


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is visible."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class WordModel(WordEncoder):
    """A tokenizers file with byte-pair merges and an end-of-word suffix."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        if model.get("end_of_word_suffix") != _END or "Lowercase" not in json.dumps(stored["normalizer"]):
            raise ValueError("not a lower-casing tokenizer with word ends")
        ids = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        left, right, merged = (np.array(x) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in pairs)))
        self._table = MergeTable(left, right, np.arange(len(pairs)), merged)
        self._inner = np.array([ids[c] for c in _byte_characters()])
        self._last = np.array([ids[c + _END] for c in _byte_characters()])
        self.ends_sentence = np.zeros(max(self._library.get_vocab_size(), 1 + max(ids.values())), bool)
        self.ends_sentence[[i for token, i in ids.items() if re.fullmatch("[.!?]+" + _END, token)]] = True

    def split(self, text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def encode_words(self, words: list[str]) -> list[bytes]:
        odd = [i for i, word in enumerate(words) if not _PLAIN.fullmatch(word) or "<|" in word]
        if odd:
            strange = self._library.encode_batch_fast([words[i] for i in odd], add_special_tokens=False)
            words = words.copy()
            for i in odd:
                words[i] = ""
        parts = _PARTS.findall("\n".join([*words, ""]).lower())
        data = np.frombuffer(("\0".join(parts) + "\0").encode(), np.uint8)
        ends = np.flatnonzero(data == 0)
        starts = np.r_[0, ends[:-1] + 1]
        between = data[starts] == 10
        owner = np.cumsum(between)[~between]
        symbols = self._inner[data]
        symbols[ends - 1] = self._last[data[ends - 1]]
        symbols, counts = self._table.merge(symbols[(data != 0) & (data != 10)], (ends - starts)[~between])
        encoded = cut_bytes(symbols, np.bincount(owner, counts, len(words)).astype(np.int64))
        for i, result in zip(odd, strange if odd else ()):
            encoded[i] = np.array(result.ids, "<i4").tobytes()
        return encoded


_MODELS: dict[str, WordModel] = {}


def load_word_model(path: str) -> WordModel:
    """The model at a path, read once per worker process."""
    if path not in _MODELS:
        _MODELS[path] = WordModel(path)
    return _MODELS[path]
