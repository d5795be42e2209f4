"""Byte-level BPE over Arrow batches with the ``tokenizers`` library.

A byte-level vocabulary spells each of the 256 bytes as one printable character.
Decoding maps the characters back to bytes and joins them before any text is
formed, so a character that is split over several tokens comes out whole.

Most words of a text occur again and again. The pre-tokenizer never joins what a
single space separates, as long as neither side is white space, so each distinct
word of a few million characters is encoded once, and the texts are put together
from its ids. Texts with other spacing are encoded whole.

The pre-tokenizer takes as long as the merges. It keeps letters, digits and
symbols apart. Where no token of the vocabulary joins two kinds, the merges
keep them apart as well, and words of common characters go without it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Bytes that a worker's store of measured words may take, about; beyond this it starts afresh.
STORED_BYTES = 40_000_000
#: What a stored word takes besides its characters and ids.
WORD_BYTES = 200
#: Characters of text that are held as words at a time.
SLICE_CHARS = 1_000_000
#: Characters of text that are encoded at a time.
ENCODED_CHARS = 4_000_000
WORDS_PER_CALL = 64
#: Words whose ids are put together at a time.
WORDS_JOINED = 1_000_000
#: Words of Latin letters, digits, symbols other than the apostrophe, and single line ends.
COMMON = "[!-&(-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+"
COMMON_WORD = re.compile(f"{COMMON}(?:\n{COMMON})*")
#: Tokens that can occur in such words, and those of a single kind.
COMMON_TOKEN = re.compile(rb"[\n -&(-~\x80-\xbf\xc3-\xc9]+")
ONE_KIND = re.compile(rb" ?(?:[A-Za-z\x80-\xbf\xc3-\xc9]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)|\s+")
#: How a rank file's vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """The file's bytes, read on the driver and sent along with the tasks (a few MB at most)."""
    with open(vocabulary_path(name, folder), "rb") as f:
        return f.read()


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte: itself where it is visible, else the next one from U+0100 on."""
    visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, cut into lists of about ``limit`` characters; a longer text stands alone."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def stored_size(words: set[str] | set[bytes]) -> int:
    return 3 * sum(map(len, words)) + WORD_BYTES * len(words)


@lru_cache(maxsize=1)
def worker_tool(kind: Callable[[bytes], object], vocabulary: bytes) -> object:
    """``kind(vocabulary)``, kept for the next partition. A worker keeps one at a time, so that stages of a job don't add up."""
    return kind(vocabulary)


class ByteLevelCodec:
    """Encodes texts to little-endian 32-bit ids and back."""

    def __init__(self, vocabulary: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.encode_special_tokens = True
        to_byte = byte_characters()
        size = self.tokenizer.get_vocab_size()
        spelled = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.bytes_of = [bytes(to_byte[c] for c in s) if all(c in to_byte for c in s) else s.encode() for s in spelled]
        self.after_space = np.array([b[:1] == b" " for b in self.bytes_of])
        self.merger = self.tokenizer
        added = self.tokenizer.get_added_tokens_decoder()  # no merge leads to these
        merged = [b for i, b in enumerate(self.bytes_of) if i not in added]
        if all(ONE_KIND.fullmatch(b) for b in merged if COMMON_TOKEN.fullmatch(b)):
            self.merger = Tokenizer.from_str(vocabulary.decode())
            self.merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
            self.merger.encode_special_tokens = True

    def _ids(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]

    def _after_space(self, words: list[str], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids as they read after a space, and how many each word has. Only a word's first token begins with a space."""
        groups = [" " + " ".join(words[i:i + WORDS_PER_CALL]) for i in range(0, len(words), WORDS_PER_CALL)]
        ids = np.concatenate([np.empty(0, "<u4"), *self._ids(groups, tokenizer)])
        return ids, np.diff(np.flatnonzero(self.after_space[ids]), append=len(ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        return [ids for part in slices(texts, ENCODED_CHARS) for ids in self._encode(part)]

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        coded, first = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        words, at = coded.dictionary.to_pylist(), coded.indices.to_numpy().copy()
        heads = [words[i] for i in at[first[:-1]]]
        common, other, odd = [], [], np.zeros(len(words) + len(texts), bool)
        for i, word in enumerate(words):
            if COMMON_WORD.fullmatch(word):
                common.append(i)
            elif word and not word[0].isspace() and not word[-1].isspace():
                other.append(i)
            else:
                odd[i] = True
        # a text's first word has no space before it, so it gets a place of its own after the distinct words
        at[first[:-1]] = np.arange(len(words), len(odd))
        odd[len(words):] = [not head or head[-1].isspace() for head in heads]
        head_ids = self._ids(heads)
        parts = [self._after_space([words[i] for i in common], self.merger), self._after_space([words[i] for i in other], self.tokenizer),
                 (np.concatenate(head_ids), np.array([len(ids) for ids in head_ids]))]
        pool, sizes = np.concatenate([ids for ids, _ in parts]), np.zeros(len(odd), np.int64)
        order = np.concatenate([common, other, np.arange(len(words), len(odd))]).astype(np.int64)
        sizes[order] = np.concatenate([n for _, n in parts])
        starts = np.zeros(len(odd), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]

        def joined(here: np.ndarray) -> bytes:
            n = sizes[here]
            return pool[np.repeat(starts[here] - np.cumsum(n) + n, n) + np.arange(n.sum())].tobytes()

        for text, a, b in zip(texts, first[:-1], first[1:]):
            if b - a > 1 and odd[at[a:b]].any():
                yield self._ids([text])[0].tobytes()
            else:
                yield b"".join(joined(at[i:min(i + WORDS_JOINED, b)]) for i in range(a, b, WORDS_JOINED))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def codec(vocabulary: bytes) -> ByteLevelCodec:
    """The worker's codec for a vocabulary."""
    return worker_tool(ByteLevelCodec, vocabulary)


class RankEncoder:
    """Encodes one text at a time from a rank file, in about half the time of ``ByteLevelCodec``.

    The split pattern cannot match runs of millions of blanks. Texts with such a
    run are encoded from ``vocabulary``, which has the same ids.
    """

    def __init__(self, ranks: bytes, vocabulary: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                          mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.vocabulary = vocabulary

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return np.frombuffer(codec(self.vocabulary).encode([text])[0], "<u4")


def encode_and_decode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None,
                      vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every row: packed 32-bit ids and the bytes they stand for.

    NULL counts as an empty text, which has no tokens.
    """
    data = read_vocabulary(vocabulary, folder)

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = codec(data)
        for frame in frames:
            at = 0
            for part in slices(frame["text"].tolist(), ENCODED_CHARS):
                ids = coder.encode(part)
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[at:at + len(part)], "n_tokens": [len(i) // 4 for i in ids],
                                    "ids": ids, "decoded": [coder.decode(i) for i in ids]})
                at += len(part)

    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return texts.mapInPandas(encoded, f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_tokens long, ids binary, decoded binary")
