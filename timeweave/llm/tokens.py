"""Fast exact encoding of whole texts with a byte-pair vocabulary file.

Merges never cross the space before a word, so a text's ids are its words' ids one after
another. Most words of a corpus repeat: each batch is split and dictionary-encoded by
Arrow, only its distinct words go through the tokenizer, and common words stay cached in
the worker from batch to batch. The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The token that vocabularies stored as ranks leave out; its id follows the last rank.
_END_OF_TEXT = "<|endoftext|>"

#: White space before a space that no word follows. The byte-level split keeps such runs
#: in one piece, and a special token ends them, so these texts are encoded whole.
_NOT_BY_WORDS = r"[\s\v\x{85}\pZ] ([\s\v\x{85}\pZ]|$)|<\|endoftext\|>"


#: The split pattern that byte-level vocabularies stored as ranks are used with.
_RANKS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The pieces that lower-case vocabularies with word ends split Latin text into, and the
#: strings in which these characters are all there is. Code 1 separates strings.
_LATIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9]|[^\s\x010-9a-zªµºß-öø-ÿ]+")
_LATIN = re.compile(r"(?!.*<\|)[ -~\t-\rªµºÀ-ÖØ-öø-ÿ]*", re.DOTALL)

#: Turns strings into their ids, one after another, and each string's number of ids.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter((i for one in ids for i in one), np.uint32, int(lengths.sum())), lengths


def plain_encoder(path: str) -> Encoder:
    """Encodes lists of strings with a file of ``tokenizers`` or of ``tiktoken`` ranks.

    Where a vocabulary comes in both forms the ids are the same and the ranks are several
    times faster. The string of a special token in a text becomes that token's id.
    """
    if path.endswith(".tiktoken"):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=_RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})
        return lambda texts: _flat([encoding.encode(t, allowed_special="all") for t in texts])
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flat([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    return _with_latin_words(path, encode) if tokenizer.get_vocab().get("a</w>") else encode


def _with_latin_words(path: str, encode: Encoder) -> Encoder:
    """``encode`` for a lower-case vocabulary with word ends, many times faster on Latin text.

    Such text needs no normalisation but lower case. Its pieces are merged as ranks, with a
    zero byte for the end of a piece, all strings in one call.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # Byte-level vocabularies write bytes that are no visible character as 256, 257, ...
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks, closes = {}, np.zeros(max(vocabulary.values()) + 1, bool)
    for token, rank in vocabulary.items():
        if not token.startswith("<|"):
            ranks[bytes(byte_of[c] for c in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>")] = rank
            closes[rank] = token.endswith("</w>")
    pieces = tiktoken.Encoding("pieces", pat_str=r"[^\x00\x01\s]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode_latin(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        marked = _LATIN_PIECES.sub("\\g<0>\0", "".join(f"{t}\1" for t in texts).lower())
        ids = pieces.encode_to_numpy(marked, disallowed_special=())
        marks = np.frombuffer(marked.encode("latin-1"), np.uint8)
        marks = marks[marks < 2]
        n_pieces = np.cumsum(marks == 0)[marks == 1]
        ends = np.concatenate([[0], np.flatnonzero(closes[ids]) + 1])[n_pieces]
        return ids, np.diff(ends, prepend=0)

    def run(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        latin = np.fromiter((_LATIN.fullmatch(t) is not None for t in texts), bool, len(texts))
        if latin.all():
            return encode_latin(texts)
        parts = [part([t for t, own in zip(texts, latin, strict=True) if own == mine]) for part, mine in ((encode_latin, True), (encode, False))]
        lengths, starts = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for (_, sizes), chosen, before in zip(parts, (latin, ~latin), (0, len(parts[0][0])), strict=True):
            lengths[chosen], starts[chosen] = sizes, before + np.cumsum(sizes) - sizes
        return gather(np.concatenate([ids for ids, _ in parts]), starts, lengths), lengths

    return run


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + length]``, concatenated."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    at = np.repeat(starts - (ends - lengths), lengths)
    at += np.arange(total)
    return flat[at]


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows whose ``sizes`` add up to about ``most``."""
    ends, at = np.cumsum(sizes.astype(np.int64)), 0
    while at < len(ends):
        until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield at, until
        at = until


def small_slices(texts: pa.Array, max_bytes: int = 8 << 20) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in consecutive slices of about ``max_bytes``, each with its position."""
    for at, until in slices(pc.binary_length(texts).to_numpy(zero_copy_only=False), max_bytes):
        yield at, texts.slice(at, until - at)


class WordEncoder:
    """Encodes string arrays through their distinct words.

    ``spaces`` says what the tokenizer does with the space before a word: ``"joined"``
    (byte-level BPE, the space belongs to the word) or ``"dropped"``. Up to ``cache_words``
    words are kept between batches.
    """

    def __init__(self, path: str, spaces: str, cache_words: int = 400_000) -> None:
        self._plain = plain_encoder(path)
        self._joined = spaces == "joined"
        self._room = cache_words
        self._known: dict[str, int] = {}
        self._flat = np.zeros(0, np.uint32)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat ids, and for each word where its ids start and how many they are."""
        slots = np.fromiter((self._known.get(w, -1) for w in words), np.int64, len(words))
        missing = np.flatnonzero(slots < 0)
        flat, starts, lengths = self._flat, self._starts, self._lengths
        if len(missing):
            new = [words[i] for i in missing]
            ids, counts = self._plain(new)
            slots[missing] = len(starts) + np.arange(len(new))
            starts = np.concatenate([starts, len(flat) + np.cumsum(counts) - counts])
            lengths = np.concatenate([lengths, counts])
            flat = np.concatenate([flat, ids])
            if len(self._known) < self._room:
                self._known.update(zip(new, slots[missing].tolist(), strict=True))
                self._flat, self._starts, self._lengths = flat, starts, lengths
        return flat, starts[slots], lengths[slots]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts, and each text's number of ids. A null text has none."""
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        words = split.flatten().dictionary_encode()
        codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        keys = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        ends = np.cumsum(per_text)
        if self._joined:
            first = ends - per_text
            opening, codes[first] = np.unique(codes[first], return_inverse=True)
            keys = [" " + k for k in keys] + [keys[i] for i in opening]
            codes[first] += len(words.dictionary)
        flat, starts, lengths = self._look_up(keys)
        sizes = lengths[codes]
        ids = gather(flat, starts[codes], sizes)
        total = np.concatenate([[0], np.cumsum(sizes)])
        counts = total[ends] - total[ends - per_text]
        if self._joined:
            odd = pc.match_substring_regex(texts, _NOT_BY_WORDS).to_numpy(zero_copy_only=False)
            if odd.any():
                ids, counts = self._replace(ids, counts, texts, np.flatnonzero(odd))
        return ids, counts

    def _replace(self, ids: np.ndarray, counts: np.ndarray, texts: pa.Array, odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same ids with those of the texts at ``odd`` encoded whole."""
        whole, sizes = self._plain(texts.take(pa.array(odd)).to_pylist())
        parts, new_at = np.split(ids, np.cumsum(counts)[:-1]), np.cumsum(sizes) - sizes
        counts = counts.copy()
        for at, start, size in zip(odd, new_at, sizes, strict=True):
            parts[at], counts[at] = whole[start : start + size], size
        return np.concatenate(parts), counts


@lru_cache(maxsize=2)
def word_encoder(path: str, spaces: str) -> WordEncoder:
    """The worker's encoder for a file; its cached words serve all later tasks there."""
    return WordEncoder(path, spaces)
